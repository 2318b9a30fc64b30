SELECT seqname, gene_id, transcript_id,
       a.unique_reads AS old_reads, b.unique_reads AS new_reads,
       a.tissue AS old_tissue, b.tissue AS new_tissue,
       a.rna2sj AS old_rna2sj, b.rna2sj AS new_rna2sj,
       a.rna2sj_cds AS old_rna2sj_cds, b.rna2sj_cds AS new_rna2sj_cds
FROM transcript_scores a JOIN scores_from_other_evidence b USING (seqname, gene_id, transcript_id)
WHERE evidence = 'enlarged'
  AND (old_reads <> new_reads OR old_tissue IS DISTINCT FROM new_tissue
       OR old_rna2sj IS DISTINCT FROM new_rna2sj OR old_rna2sj_cds IS DISTINCT FROM new_rna2sj_cds)
