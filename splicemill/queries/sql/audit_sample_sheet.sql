SELECT sample_id,
       CASE WHEN count(source_name) = 0 THEN 'unlisted'
            WHEN count(aligned_at) = 0 THEN 'undelivered'
            WHEN count(DISTINCT source_name) > 1 THEN 'conflict' ELSE 'ok' END AS status,
       count(source_name) AS sheet_rows, count(DISTINCT source_name) AS source_names,
       count(aligned_at) AS junction_rows, count(DISTINCT aligned_at) AS alignments
FROM (SELECT ena_run || '.1' AS sample_id, source_name FROM sample_sheet WHERE ena_run IS NOT NULL
      UNION ALL BY NAME
      SELECT sample_id, aligned_at FROM star_junctions)
GROUP BY sample_id
