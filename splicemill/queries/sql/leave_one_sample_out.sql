-- Scores every transcript again without each sample in turn.
WITH removals AS (
  SELECT sample_id AS removed FROM sample_tissues
), peaks AS (
  SELECT removed, seqname, start_pos, end_pos, max(reads) AS peak
  FROM observed_counts JOIN removals ON removed <> sample_id GROUP BY ALL
), rescored AS (
  SELECT seqname, gene_id, transcript_id, removed, min(coalesce(peak, 0)) AS reads
  FROM eligible_introns CROSS JOIN removals
  LEFT JOIN peaks USING (removed, seqname, start_pos, end_pos) GROUP BY ALL
)
SELECT seqname, gene_id, transcript_id, unique_reads,
       coalesce(min(reads), unique_reads) AS worst_reads,
       first(removed ORDER BY reads, removed) FILTER (reads < unique_reads) AS critical_sample,
       count(*) FILTER (reads < unique_reads) AS n_critical
FROM transcript_scores LEFT JOIN rescored USING (seqname, gene_id, transcript_id)
GROUP BY seqname, gene_id, transcript_id, unique_reads
