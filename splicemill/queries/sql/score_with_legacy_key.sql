SELECT l.*, c.unique_reads AS current_reads, c.rna2sj AS current_rna2sj,
       c.rna2sj_cds AS current_rna2sj_cds, l IS DISTINCT FROM c AS differs
FROM (SELECT * EXCLUDE (evidence) FROM scores_from_other_evidence WHERE evidence = 'legacy') l
JOIN transcript_scores c USING (seqname, gene_id, transcript_id)
