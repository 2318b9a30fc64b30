SELECT coalesce(j.motif, 'all') AS motif, coalesce(j.status, 'all') AS status,
       coalesce(j.recurrence, 'all') AS recurrence, count(*) AS n_junctions,
       avg(end_pos - start_pos + 1) AS mean_length, avg(peak) AS mean_peak
FROM (SELECT start_pos, end_pos, max(unique_reads) AS peak,
             CASE WHEN max(intron_motif) = 0 THEN 'non-canonical'
                  WHEN max(intron_motif) IN (1, 2) THEN 'GT/AG'
                  WHEN max(intron_motif) IN (3, 4) THEN 'GC/AG'
                  WHEN max(intron_motif) IN (5, 6) THEN 'AT/AC' ELSE 'unknown' END AS motif,
             CASE WHEN bool_or(annotated = 1) THEN 'annotated' ELSE 'unannotated' END AS status,
             CASE WHEN count(DISTINCT sample_id) = 1 THEN 'single'
                  WHEN count(DISTINCT sample_id) <= 9 THEN 'few' ELSE 'many' END AS recurrence
      FROM star_junctions GROUP BY seqname, start_pos, end_pos) j
GROUP BY CUBE (j.motif, j.status, j.recurrence) HAVING count(*) > 0
