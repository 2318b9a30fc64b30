WITH chains AS (
  SELECT seqname, gene_id, transcript_id, sample_id, tissue, min(coalesce(reads, 0)) AS chain
  FROM eligible_introns CROSS JOIN sample_tissues
  LEFT JOIN observed_counts USING (sample_id, tissue, seqname, start_pos, end_pos)
  GROUP BY ALL HAVING chain >= 1
)
SELECT seqname, gene_id, transcript_id, count(chain) AS n_samples,
       count(DISTINCT tissue) AS n_tissues, coalesce(max(chain), 0) AS best_reads,
       first(sample_id ORDER BY chain DESC, sample_id) AS best_sample
FROM (SELECT DISTINCT seqname, gene_id, transcript_id FROM intron_table)
LEFT JOIN chains USING (seqname, gene_id, transcript_id)
GROUP BY seqname, gene_id, transcript_id
