-- Each sample's greatest observed count per junction.
SELECT sample_id, tissue, seqname, start_pos, end_pos, max(unique_reads) AS reads
FROM observations GROUP BY ALL
