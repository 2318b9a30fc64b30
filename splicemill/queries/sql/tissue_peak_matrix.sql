SELECT seqname, start_pos, end_pos, list(coalesce(unique_reads, 0) ORDER BY tissue) AS peaks,
       count(*) FILTER (unique_reads >= 1) AS n_tissues
FROM (SELECT DISTINCT seqname, start_pos, end_pos FROM tissue_peaks)
CROSS JOIN (SELECT DISTINCT tissue FROM tissue_peaks)
LEFT JOIN tissue_peaks USING (seqname, start_pos, end_pos, tissue)
GROUP BY seqname, start_pos, end_pos
