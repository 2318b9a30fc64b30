-- Every GENCODE transcript beside every RefSeq transcript of its sequence, with their introns.
WITH chains AS (
  SELECT annotation_version, seqname, gene_id, transcript_id,
         list(start_pos || '-' || end_pos ORDER BY start_pos) AS whole,
         list(start_pos || '-' || end_pos ORDER BY start_pos)
           FILTER (cds_coverage = 'full') AS coding
  FROM introns_of_all_releases GROUP BY ALL
)
SELECT seqname, g.gene_id AS gencode_gene_id, g.transcript_id AS gencode_transcript_id,
       r.gene_id AS refseq_gene_id, r.transcript_id AS refseq_transcript_id,
       [g.whole, r.whole] AS whole, [g.coding, r.coding] AS coding
FROM chains g JOIN chains r USING (seqname)
WHERE g.annotation_version = 'g62' AND r.annotation_version = 'r214'
