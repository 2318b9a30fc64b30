SELECT l.line_id, l.sample_id, t.tissue, j.* EXCLUDE (line_id, sample_id),
       coalesce(l.problem, CASE WHEN t.tissue IS NULL THEN 'unlisted' END) AS problem
FROM checked_star_lines l
LEFT JOIN sample_tissues t USING (sample_id)
LEFT JOIN (SELECT * FROM scan_star_junctions SEMI JOIN sample_tissues USING (sample_id)) j
  ON j.line_id = l.line_id
