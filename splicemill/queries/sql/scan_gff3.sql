SELECT line_id, annotation_version, f[1] AS seqname,
       nullif(nullif(f[2], ''), '.') AS feature_source, f[3] AS feature_type,
       f[4]::BIGINT AS start_pos, f[5]::BIGINT AS end_pos,
       CASE WHEN regexp_full_match(f[6], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(f[6] AS DOUBLE) END AS score,
       nullif(nullif(f[7], ''), '.') AS strand,
       CASE WHEN f[8] IN ('0', '1', '2') THEN f[8]::INT END AS phase,
       nullif(nullif(f[9], ''), '.') AS attributes
FROM gff_records
