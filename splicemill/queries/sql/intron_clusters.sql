WITH RECURSIVE junctions AS (
  SELECT * FROM unfiltered_peaks WHERE peak_reads >= 1
), links AS (
  SELECT seqname, [a.start_pos, a.end_pos] AS here, [b.start_pos, b.end_pos] AS there
  FROM junctions a JOIN junctions b USING (seqname, start_pos)
  UNION
  SELECT seqname, [a.start_pos, a.end_pos], [b.start_pos, b.end_pos]
  FROM junctions a JOIN junctions b USING (seqname, end_pos)
), reach AS (
  SELECT *, [start_pos, end_pos] AS here FROM junctions
  UNION
  SELECT seqname, start_pos, end_pos, peak_reads, there FROM reach JOIN links USING (seqname, here)
)
SELECT seqname, start_pos, end_pos, least_junction[1] AS cluster_start,
       least_junction[2] AS cluster_end, count(*) OVER linked AS cluster_size, peak_reads,
       peak_reads / sum(peak_reads) OVER linked AS read_share
FROM (SELECT * EXCLUDE (here), min(here) AS least_junction FROM reach GROUP BY ALL)
WINDOW linked AS (PARTITION BY seqname, least_junction)
