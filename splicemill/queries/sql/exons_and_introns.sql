SELECT * EXCLUDE (nexons, ncds), nexons, ncds
FROM (SELECT * FROM exon_cds_table UNION ALL BY NAME SELECT * FROM intron_table)
