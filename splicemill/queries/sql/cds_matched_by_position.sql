SELECT e.*, c.start_cds, c.end_cds
FROM coding_gene_features e
JOIN (SELECT seqname, gene_id, transcript_id, strand, gene_name,
             start_pos AS start_cds, min(end_pos) AS end_cds
      FROM coding_gene_features
      WHERE feature_type = 'CDS' AND (exon_id IS NULL OR exon_number IS NULL)
      GROUP BY ALL) c USING (seqname, gene_id, transcript_id)
WHERE e.feature_type = 'exon' AND c.strand IS NOT DISTINCT FROM e.strand
  AND c.gene_name IS NOT DISTINCT FROM e.gene_name
  AND e.start_pos <= c.start_cds AND c.end_cds <= e.end_pos
