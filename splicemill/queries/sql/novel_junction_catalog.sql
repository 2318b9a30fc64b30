SELECT seqname, start_pos, end_pos,
       CASE WHEN known_start AND known_end THEN 'new_pairing' WHEN known_start THEN 'new_end'
            WHEN known_end THEN 'new_start' ELSE 'new_both' END AS novelty,
       n_samples, total_reads, peak_reads
FROM (SELECT *,
             (seqname, start_pos) IN (SELECT (seqname, start_pos) FROM intron_table) AS known_start,
             (seqname, end_pos) IN (SELECT (seqname, end_pos) FROM intron_table) AS known_end
      FROM (SELECT seqname, start_pos, end_pos, count(*) FILTER (reads >= 1) AS n_samples,
                   sum(reads)::BIGINT AS total_reads, max(reads) AS peak_reads
            FROM merged_rows ANTI JOIN intron_table USING (seqname, start_pos, end_pos)
            GROUP BY ALL HAVING n_samples >= 3 AND count(*) FILTER (annotated = 1) = 0))
