SELECT seqname, gene_id, transcript_id, count(*) AS n_eligible
FROM intron_table GROUP BY ALL HAVING bool_and(cds_coverage = 'none')
