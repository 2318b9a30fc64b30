WITH samples AS (
  SELECT sample_id, row_number() OVER (ORDER BY min(arrived_at), sample_id) AS sample_rank
  FROM star_junctions GROUP BY sample_id
), firsts AS (
  SELECT seqname, start_pos, end_pos, min(sample_rank) AS sample_rank
  FROM star_junctions JOIN samples USING (sample_id) WHERE unique_reads >= 1 GROUP BY ALL
)
SELECT sample_id, sample_rank, count(start_pos) AS new_junctions,
       (sum(count(start_pos)) OVER (ORDER BY sample_rank))::BIGINT AS total_junctions,
       count(known) AS new_introns,
       (sum(count(known)) OVER (ORDER BY sample_rank))::BIGINT AS total_introns
FROM samples LEFT JOIN firsts USING (sample_rank)
LEFT JOIN known_junctions USING (seqname, start_pos, end_pos)
GROUP BY sample_id, sample_rank
