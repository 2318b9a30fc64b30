SELECT seqname, start_pos, end_pos, flagged_peak, max(unique_reads) AS unfiltered_peak,
       n_transcripts, count(DISTINCT sample_id) AS n_samples
FROM (SELECT seqname, start_pos, end_pos, unique_reads AS flagged_peak, count(*) AS n_transcripts
      FROM intron_reads GROUP BY ALL)
JOIN labelled_rows USING (seqname, start_pos, end_pos)
WHERE tissue IS NOT NULL AND unique_reads > flagged_peak
GROUP BY ALL
