SELECT seqname, start_pos, end_pos, tissue, max(unique_reads) AS unique_reads
FROM observations GROUP BY ALL
