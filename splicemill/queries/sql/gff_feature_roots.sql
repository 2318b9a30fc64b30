-- Walks down from the records where links end; whatever is never reached hangs on a cycle.
WITH RECURSIVE links AS (
  SELECT r.line_id, r.feature_type, r.parents[1] AS link, p.line_id AS parent_line
  FROM described_records r
  LEFT JOIN named_records p
    ON p.annotation_version = r.annotation_version AND p.seqname = r.seqname
   AND p.id = r.parents[1]
), reached AS (
  SELECT line_id, CASE WHEN link IS NULL THEN 'rooted' ELSE 'orphan' END AS status,
         line_id AS root_line_id, feature_type AS root_type, 0 AS depth
  FROM links WHERE parent_line IS NULL
  UNION ALL
  SELECT links.line_id, status, root_line_id, root_type, depth + 1
  FROM reached JOIN links ON links.parent_line = reached.line_id
)
SELECT line_id, coalesce(status, 'cycle') AS status, root_line_id, root_type, depth
FROM links LEFT JOIN reached USING (line_id)
