SELECT e.*, c.start_pos AS start_cds, c.end_pos AS end_cds
FROM (SELECT * FROM coding_gene_features WHERE feature_type = 'exon') e
LEFT JOIN (SELECT * FROM coding_gene_features WHERE feature_type = 'CDS') c
  ON c.seqname = e.seqname AND c.gene_id = e.gene_id AND c.transcript_id = e.transcript_id
 AND c.strand IS NOT DISTINCT FROM e.strand AND c.gene_name IS NOT DISTINCT FROM e.gene_name
 AND CASE WHEN c.exon_id IS NULL OR c.exon_number IS NULL
          THEN e.start_pos <= c.start_pos AND c.end_pos <= e.end_pos
          ELSE c.exon_id = e.exon_id AND c.exon_number = e.exon_number END
QUALIFY row_number() OVER (
  PARTITION BY e.seqname, e.gene_id, e.transcript_id, e.start_pos, e.end_pos
  ORDER BY c.start_pos, c.end_pos, e.exon_number, e.exon_id, e.strand, e.gene_name) = 1
