SELECT * FROM gencode_features
UNION ALL
SELECT * EXCLUDE (parent_id) FROM refseq_features
