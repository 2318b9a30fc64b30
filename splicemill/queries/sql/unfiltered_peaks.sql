-- Each junction's greatest count, whatever the sample or flag.
SELECT seqname, start_pos, end_pos, max(unique_reads) AS peak_reads FROM star_junctions GROUP BY ALL
