WITH RECURSIVE links AS (
  SELECT DISTINCT seqname, [a.gene_id, a.transcript_id] AS here,
         [b.gene_id, b.transcript_id] AS there
  FROM intron_table a JOIN intron_table b USING (seqname, start_pos, end_pos)
), reach AS (
  SELECT seqname, gene_id, transcript_id, [gene_id, transcript_id] AS here FROM intron_table
  UNION
  SELECT seqname, gene_id, transcript_id, there FROM reach JOIN links USING (seqname, here)
)
SELECT seqname, gene_id, transcript_id, min(here)[1] AS locus_gene_id,
       min(here)[2] AS locus_transcript_id, count(*) AS n_transcripts,
       count(DISTINCT here[1]) AS n_genes
FROM reach GROUP BY seqname, gene_id, transcript_id
