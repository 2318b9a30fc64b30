SELECT * EXCLUDE (cds), cds[1] AS start_cds, cds[2] AS end_cds
FROM (SELECT e.*,
             (SELECT min([c.start_pos, c.end_pos]) FROM coding_gene_features c
              WHERE c.feature_type = 'CDS' AND c.seqname = e.seqname AND c.gene_id = e.gene_id
                AND c.transcript_id = e.transcript_id AND c.strand IS NOT DISTINCT FROM e.strand
                AND c.gene_name IS NOT DISTINCT FROM e.gene_name
                AND c.exon_id = e.exon_id AND c.exon_number = e.exon_number) AS cds
      FROM coding_gene_features e WHERE feature_type = 'exon')
