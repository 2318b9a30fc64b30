SELECT seqname, gene_id, start_pos, end_pos, strand, count(DISTINCT transcript_id) AS n_transcripts,
       max(j.unique_reads) AS unique_reads,
       coalesce(max(j.unique_reads) FILTER (['-', '+'][nstrand] IS DISTINCT FROM strand), 0)
         AS sense_peak
FROM intron_table
JOIN star_junctions j USING (seqname, start_pos, end_pos)
JOIN sample_tissues USING (sample_id)
WHERE annotated = 1 AND strand IN ('+', '-')
GROUP BY ALL HAVING sense_peak < max(j.unique_reads)
