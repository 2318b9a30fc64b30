SELECT sample_id, seqname, start_pos, end_pos, tissue, reads AS unique_reads,
       reads * 1e6 / sum(reads) OVER (PARTITION BY sample_id) AS per_million,
       count(*) OVER (PARTITION BY seqname, start_pos, end_pos) AS n_samples
FROM merged_rows LEFT JOIN sample_tissues USING (sample_id) WHERE reads >= 1
