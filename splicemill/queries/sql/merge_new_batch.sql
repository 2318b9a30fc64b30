SELECT merged.*, p.unique_reads AS previous_reads,
       CASE WHEN p.unique_reads IS NULL THEN 'inserted'
            WHEN merged.unique_reads > p.unique_reads THEN 'raised' ELSE 'kept' END AS outcome
FROM (SELECT seqname, start_pos, end_pos, tissue, max(unique_reads) AS unique_reads
      FROM observations_with_new_batch GROUP BY ALL) merged
LEFT JOIN tissue_peaks p USING (seqname, start_pos, end_pos, tissue)
