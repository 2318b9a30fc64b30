WITH checked AS (
  SELECT line_id,
         CASE WHEN len(f) <> 6 THEN 'width'
              WHEN f[1] = ''
                OR len([x FOR x IN [f[2], f[3], f[5]] IF regexp_full_match(x, '[0-9]{1,18}')]) < 3
                THEN 'format'
              WHEN f[2]::BIGINT NOT BETWEEN 1 AND f[3]::BIGINT THEN 'range' END AS problem,
         CASE WHEN problem IS NULL THEN f END AS good
  FROM (SELECT *, string_split(line_text, chr(9)) AS f FROM labelled_lines)
)
SELECT line_id, good[1] AS seqname, good[2]::BIGINT AS start_pos, good[3]::BIGINT AS end_pos,
       good[5]::BIGINT AS unique_reads, nullif(good[6], '') AS tissue, problem
FROM checked
