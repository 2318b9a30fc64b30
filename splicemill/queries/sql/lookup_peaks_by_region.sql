SELECT seqname, gene_id, region_start, region_end, start_pos, end_pos, tissue, unique_reads
FROM (SELECT seqname, gene_id, min(start_pos) AS region_start, max(end_pos) AS region_end
      FROM gene_features WHERE gene_id IS NOT NULL GROUP BY ALL)
JOIN tissue_peaks USING (seqname)
WHERE start_pos <= region_end AND region_start <= end_pos
