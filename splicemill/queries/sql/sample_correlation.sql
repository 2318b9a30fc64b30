WITH samples AS (
  SELECT DISTINCT sample_id FROM star_junctions
), dense AS (
  SELECT sample_id, seqname, start_pos, end_pos, ln(1 + coalesce(reads, 0)) AS level
  FROM (SELECT DISTINCT seqname, start_pos, end_pos FROM star_junctions WHERE annotated = 1)
  CROSS JOIN samples
  LEFT JOIN merged_rows USING (sample_id, seqname, start_pos, end_pos)
), measured AS (
  SELECT a.sample_id AS sample_a, b.sample_id AS sample_b,
         count(*) FILTER (a.level > 0 AND b.level > 0) AS shared,
         CASE WHEN min(a.level) < max(a.level) AND min(b.level) < max(b.level)
              THEN corr(a.level, b.level) END AS correlation
  FROM dense a JOIN dense b USING (seqname, start_pos, end_pos)
  WHERE a.sample_id < b.sample_id GROUP BY 1, 2
)
SELECT sample_a, sample_b, coalesce(shared, 0) AS n_shared, correlation
FROM samples a(sample_a) JOIN samples b(sample_b) ON sample_a < sample_b
LEFT JOIN measured USING (sample_a, sample_b)
