SELECT seqname, gene_id, transcript_id, count(*) AS n_introns,
       count(*) FILTER (users = 1) AS n_private,
       count(*) FILTER (users = 1 AND unique_reads >= 1) AS n_private_seen,
       min(unique_reads) FILTER (users = 1) AS min_private_reads,
       max(unique_reads) FILTER (users = 1) AS max_private_reads
FROM (SELECT *, count(*) OVER (PARTITION BY seqname, gene_id, start_pos, end_pos) AS users
      FROM intron_reads)
GROUP BY ALL
