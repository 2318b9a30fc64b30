SELECT *, count(*) OVER (PARTITION BY seqname, gene_id, transcript_id) AS n_eligible
FROM (SELECT * FROM intron_table
      QUALIFY cds_coverage = 'full'
           OR bool_and(cds_coverage = 'none') OVER (PARTITION BY seqname, gene_id, transcript_id))
