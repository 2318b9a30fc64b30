WITH rates AS (
  SELECT *, reads * 1e6 / nullif(sum(reads) OVER (PARTITION BY sample_id), 0) AS rate
  FROM observed_counts
), introns AS (
  SELECT seqname, gene_id, transcript_id, start_pos, coalesce(max(rate), 0) AS peak
  FROM intron_table LEFT JOIN rates USING (seqname, start_pos, end_pos) GROUP BY ALL
)
SELECT seqname, gene_id, transcript_id, min(peak) AS weakest_rate, gene_mean_rate,
       min(peak) / nullif(gene_mean_rate, 0) AS score
FROM introns SEMI JOIN eligible_introns USING (seqname, gene_id, transcript_id, start_pos)
JOIN (SELECT seqname, gene_id, avg(peak) AS gene_mean_rate FROM introns GROUP BY ALL)
  USING (seqname, gene_id)
GROUP BY seqname, gene_id, transcript_id, gene_mean_rate
