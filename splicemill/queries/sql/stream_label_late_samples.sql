SELECT sample_id, tissue, listed_at, count(listed_at) AS released_rows,
       count(*) FILTER (arrived_at < listed_at) AS waited_rows,
       count(*) - count(listed_at) AS held_rows
FROM star_junctions
LEFT JOIN sample_tissues USING (sample_id)
LEFT JOIN (SELECT ena_run || '.1' AS sample_id, arg_min(listed_at, row_id) AS listed_at
           FROM sample_sheet GROUP BY ALL) USING (sample_id)
GROUP BY sample_id, tissue, listed_at
