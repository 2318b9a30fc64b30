SELECT seqname, start_pos, end_pos,
       list_sum([1 - ln(1 + x) / ln(1 + unique_reads) FOR x IN peaks]) / nullif(len(peaks) - 1, 0)
         AS tau,
       tissue AS top_tissue, unique_reads AS top_reads, n_tissues
FROM tissue_peak_matrix JOIN junction_peaks USING (seqname, start_pos, end_pos)
WHERE unique_reads >= 1
