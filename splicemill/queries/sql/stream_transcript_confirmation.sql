SELECT seqname, gene_id, transcript_id, count(*) AS n_eligible, count(seen_at) AS n_confirmed,
       CASE WHEN count(seen_at) = count(*) THEN max(seen_at) END AS confirmed_at
FROM eligible_introns
LEFT JOIN (SELECT seqname, start_pos, end_pos, min(arrived_at) AS seen_at
           FROM star_junctions JOIN sample_tissues USING (sample_id)
           WHERE annotated = 1 AND unique_reads >= 3
           GROUP BY ALL) USING (seqname, start_pos, end_pos)
GROUP BY seqname, gene_id, transcript_id
