SELECT seqname, start_pos, end_pos, list(sample_id ORDER BY seen_at, sample_id)[:3] AS sample_ids,
       min(seen_at) AS first_seen_at, list(seen_at ORDER BY seen_at)[3] AS alerted_at
FROM (SELECT seqname, start_pos, end_pos, sample_id, min(arrived_at) AS seen_at
      FROM star_junctions WHERE annotated = 0 AND unique_reads >= 2 GROUP BY ALL)
GROUP BY seqname, start_pos, end_pos HAVING count(*) >= 3
