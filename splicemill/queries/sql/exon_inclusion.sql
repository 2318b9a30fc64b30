WITH pairs AS (
  SELECT DISTINCT seqname, start_pos AS left_start, end_pos AS left_end,
         lead(start_pos) OVER chain AS right_start, lead(end_pos) OVER chain AS right_end
  FROM intron_table
  WINDOW chain AS (PARTITION BY seqname, gene_id, transcript_id ORDER BY start_pos)
), counted AS (
  SELECT pairs.*, tissue,
         sum(total_reads * (start_pos = left_start AND end_pos = left_end)::INT)::BIGINT
           AS left_reads,
         sum(total_reads * (start_pos = right_start AND end_pos = right_end)::INT)::BIGINT
           AS right_reads,
         sum(total_reads * (start_pos = left_start AND end_pos = right_end)::INT)::BIGINT
           AS skip_reads
  FROM pairs JOIN tissue_totals USING (seqname)
  WHERE start_pos IN (left_start, right_start)
  GROUP BY ALL HAVING left_reads + right_reads + skip_reads > 0
)
SELECT *, (left_reads + right_reads) / (left_reads + right_reads + 2 * skip_reads) AS inclusion
FROM counted
QUALIFY max(skip_reads)
          OVER (PARTITION BY seqname, left_start, left_end, right_start, right_end) > 0
