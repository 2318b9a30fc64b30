SELECT i.*, coalesce(p.unique_reads, 0) AS unique_reads, p.tissue
FROM intron_table i LEFT JOIN junction_peaks p USING (seqname, start_pos, end_pos)
