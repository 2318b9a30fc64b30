-- Lists every strength and length with which each exon can be reached from a first exon.
WITH RECURSIVE exons AS (
  SELECT DISTINCT seqname, gene_id, [start_pos, end_pos] AS exon FROM exon_cds_table
), moves AS (
  SELECT DISTINCT i.seqname, i.gene_id, a.exon, b.exon AS next_exon, unique_reads
  FROM intron_reads i
  JOIN exons a ON a.seqname = i.seqname AND a.gene_id = i.gene_id AND a.exon[2] = i.start_pos - 1
  JOIN exons b ON b.seqname = i.seqname AND b.gene_id = i.gene_id AND b.exon[1] = i.end_pos + 1
), transcripts AS (
  SELECT * FROM (SELECT seqname, gene_id, transcript_id, min([start_pos, end_pos]) AS first_exon,
                        max([start_pos, end_pos]) AS exon FROM exon_cds_table GROUP BY ALL)
  JOIN (SELECT seqname, gene_id, transcript_id, min(unique_reads) AS own_reads
        FROM intron_reads GROUP BY ALL) USING (seqname, gene_id, transcript_id)
), walks AS (
  SELECT seqname, gene_id, first_exon, first_exon AS exon, NULL::BIGINT AS strength,
         0::BIGINT AS steps
  FROM transcripts
  UNION
  SELECT seqname, gene_id, first_exon, next_exon, least(strength, unique_reads), steps + 1
  FROM walks JOIN moves USING (seqname, gene_id, exon)
)
SELECT seqname, gene_id, transcript_id, own_reads, max(strength) AS best_reads,
       first(steps ORDER BY strength DESC, steps) AS n_steps
FROM transcripts LEFT JOIN walks USING (seqname, gene_id, first_exon, exon)
GROUP BY seqname, gene_id, transcript_id, own_reads
