SELECT seqname, start_pos, end_pos,
       max(reads) FILTER (side = 'cohort') AS cohort_reads,
       max(reads) FILTER (side = 'labelled') AS labelled_reads,
       max(reads) AS unique_reads,
       first(tissue ORDER BY reads DESC, tissue) AS tissue,
       CASE count(DISTINCT side) FILTER (reads >= 1)
            WHEN 2 THEN 'both' WHEN 1 THEN max(side) FILTER (reads >= 1)
            ELSE 'neither' END AS confirmed_by
FROM (SELECT 'cohort' AS side, seqname, start_pos, end_pos, unique_reads AS reads, tissue
      FROM junction_peaks
      UNION ALL
      SELECT 'labelled', seqname, start_pos, end_pos, unique_reads, tissue
      FROM scan_labelled_junctions WHERE problem IS NULL)
GROUP BY seqname, start_pos, end_pos
