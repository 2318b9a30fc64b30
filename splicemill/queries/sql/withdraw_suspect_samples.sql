SELECT s.* EXCLUDE (evidence), p.unique_reads AS previous_reads, p.tissue AS previous_tissue,
       p.rna2sj_cds AS previous_rna2sj_cds
FROM scores_from_other_evidence s JOIN transcript_scores p USING (seqname, gene_id, transcript_id)
WHERE evidence = 'trusted'
