-- TSV writes empty text and null alike.
SELECT * REPLACE (nullif(gene_name, '') AS gene_name) FROM intron_table
