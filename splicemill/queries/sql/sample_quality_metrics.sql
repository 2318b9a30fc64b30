SELECT sample_id, sum(copies)::BIGINT AS n_rows, count(*) AS n_junctions,
       sum(reads)::BIGINT AS total_reads, median(reads::DOUBLE) AS median_reads,
       avg((annotated = 1)::INT) AS annotated_share,
       avg((intron_motif = 0)::INT) AS noncanonical_share,
       sum(ambiguous) / nullif(sum(ambiguous + reads), 0) AS multimapping_share
FROM merged_rows GROUP BY sample_id
