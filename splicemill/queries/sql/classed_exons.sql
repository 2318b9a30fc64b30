SELECT * REPLACE (coalesce(e.start_cds, start_pos) AS start_cds,
                  coalesce(e.end_cds, end_pos) AS end_cds),
       CASE WHEN e.start_cds IS NULL THEN 'none'
            WHEN e.start_cds = start_pos AND e.end_cds = end_pos THEN 'full'
            ELSE 'partial' END AS cds_coverage
FROM distinct_exons e
