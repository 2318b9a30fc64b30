SELECT * FROM observations
UNION ALL
SELECT sample_id, seqname, start_pos, end_pos, unique_reads, tissue
FROM ingest_sample_folders WHERE problem IS NULL AND annotated = 1
