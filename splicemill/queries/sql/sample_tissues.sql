SELECT ena_run || '.1' AS sample_id, source_name, split_part(source_name, '_', 1) AS tissue
FROM sample_sheet WHERE ena_run IS NOT NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY ena_run)
