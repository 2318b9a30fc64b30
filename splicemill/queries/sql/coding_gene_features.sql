SELECT * FROM gene_features
WHERE feature_type IN ('exon', 'CDS') AND gene_type = 'protein_coding'
  AND gene_id IS NOT NULL AND transcript_id IS NOT NULL
