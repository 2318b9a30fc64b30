SELECT make_timestamp(epoch_us(aligned_at))::DATE AS aligned_day, count(*) AS n_rows,
       sum(unique_reads)::BIGINT AS total_reads, count(DISTINCT sample_id) AS n_samples,
       count(*) FILTER (epoch_us(arrived_at) - epoch_us(aligned_at) > 86400000000) AS late_rows,
       max(arrived_at) AS last_arrival
FROM star_junctions GROUP BY ALL
