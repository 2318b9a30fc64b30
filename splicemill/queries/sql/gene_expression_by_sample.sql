SELECT *, mean_reads * 1e6 / sum(mean_reads) OVER (PARTITION BY sample_id) AS per_million
FROM (SELECT seqname, gene_id, sample_id, sum(reads)::BIGINT AS total_reads,
             sum(reads) / max(n_junctions) AS mean_reads
      FROM (SELECT *, count(*) OVER (PARTITION BY seqname, gene_id) AS n_junctions
            FROM (SELECT DISTINCT seqname, gene_id, start_pos, end_pos FROM intron_table))
      JOIN merged_rows USING (seqname, start_pos, end_pos)
      GROUP BY ALL HAVING total_reads >= 1)
