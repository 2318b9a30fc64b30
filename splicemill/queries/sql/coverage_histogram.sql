SELECT annotation_version, feature_type, cds_coverage, count(*) AS n_features,
       count(DISTINCT (seqname, start_pos, end_pos)) AS n_distinct
FROM complete_releases GROUP BY ALL
