-- The lines of the new junction files, split and with any problem of their own.
SELECT line_id, split_part(file_path, '/', 2) AS sample_id, f,
       CASE WHEN len(f) <> 9 THEN 'width'
            WHEN f[1] = '' OR len([x FOR x IN f[2:] IF regexp_full_match(x, '[0-9]{1,18}')]) < 8
              THEN 'format'
            WHEN f[2]::BIGINT NOT BETWEEN 1 AND f[3]::BIGINT OR f[4]::BIGINT > 2
              OR f[5]::BIGINT > 6 OR f[6]::BIGINT > 1 OR f[9]::BIGINT > 2147483647 THEN 'range'
       END AS problem
FROM (SELECT *, string_split(line_text, chr(9)) AS f FROM star_lines)
WHERE regexp_full_match(file_path, 'incoming/[^/]+/SJ[.]out[.]tab')
