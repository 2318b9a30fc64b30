SELECT seqname, gene_id, avg(unique_reads::DOUBLE) AS gene_mean,
       avg(unique_reads::DOUBLE) FILTER (cds_coverage = 'full') AS gene_mean_cds
FROM intron_reads GROUP BY ALL
