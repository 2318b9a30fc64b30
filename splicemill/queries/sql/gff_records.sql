-- The well-formed GFF3 lines, split into their nine fields.
SELECT *
FROM (SELECT *, string_split(line_text, chr(9)) AS f FROM gff_lines)
WHERE NOT starts_with(line_text, '#') AND len(f) = 9
  AND f[1] NOT IN ('', '.') AND f[3] NOT IN ('', '.')
  AND regexp_full_match(f[4], '[0-9]{1,18}') AND regexp_full_match(f[5], '[0-9]{1,18}')
  AND TRY_CAST(f[4] AS BIGINT) BETWEEN 1 AND TRY_CAST(f[5] AS BIGINT)
