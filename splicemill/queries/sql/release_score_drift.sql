WITH lineages AS (
  SELECT *, split_part(transcript_id, '.', 1) AS stable_id FROM score_all_releases
  QUALIFY row_number() OVER (PARTITION BY annotation_version, seqname, stable_id
                             ORDER BY gene_id, transcript_id) = 1
)
SELECT seqname, stable_id, a.unique_reads AS old_reads, b.unique_reads AS new_reads,
       a.rna2sj_cds AS old_rna2sj_cds, b.rna2sj_cds AS new_rna2sj_cds,
       CASE WHEN a.start_pos <> b.start_pos OR a.end_pos <> b.end_pos THEN 'junction'
            ELSE 'gene_mean' END AS cause
FROM lineages a JOIN lineages b USING (seqname, stable_id)
WHERE a.annotation_version = 'g61' AND b.annotation_version = 'g62'
  AND (old_reads <> new_reads OR old_rna2sj_cds IS DISTINCT FROM new_rna2sj_cds)
