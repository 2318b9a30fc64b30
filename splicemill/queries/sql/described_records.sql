-- The records with a column for each attribute that the dialects use; empty ones are absent.
WITH present AS (
  SELECT line_id, attr_key, nullif(attr_value, '') AS whole,
         [item FOR item IN attr_items IF item <> ''] AS items
  FROM gff_attributes
), wide AS (
  SELECT line_id,
         max(whole) FILTER (attr_key = 'ID') AS id,
         max(items) FILTER (attr_key = 'Parent') AS parents,
         max(items) FILTER (attr_key = 'Dbxref') AS xrefs,
         max(whole) FILTER (attr_key = 'gene') AS gene,
         max(whole) FILTER (attr_key = 'gene_biotype') AS gene_biotype,
         max(whole) FILTER (attr_key = 'gene_id') AS gene_id,
         max(whole) FILTER (attr_key = 'gene_name') AS gene_name,
         max(whole) FILTER (attr_key = 'gene_type') AS gene_type,
         max(whole) FILTER (attr_key = 'transcript_id') AS transcript_id,
         max(whole) FILTER (attr_key = 'exon_id') AS exon_id,
         max(whole) FILTER (attr_key = 'exon_number') AS exon_number
  FROM present GROUP BY line_id
)
SELECT *, substr([x FOR x IN xrefs IF starts_with(x, 'GeneID:')][1], 8) AS xref_gene_id
FROM scan_gff3 LEFT JOIN wide USING (line_id)
