-- The samples' counts summed per tissue and junction.
SELECT tissue, seqname, start_pos, end_pos, sum(unique_reads)::BIGINT AS total_reads
FROM sample_junction_counts WHERE tissue IS NOT NULL GROUP BY ALL
