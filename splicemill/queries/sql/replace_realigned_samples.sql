SELECT sample_id, seqname, start_pos, end_pos, max(annotated) AS annotated,
       max(unique_reads) AS unique_reads, aligned_at
FROM (SELECT * FROM star_junctions
      QUALIFY aligned_at = max(aligned_at) OVER (PARTITION BY sample_id))
GROUP BY ALL
