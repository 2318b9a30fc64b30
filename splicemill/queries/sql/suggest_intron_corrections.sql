WITH evidence AS (
  SELECT seqname, start_pos, end_pos, coalesce(peak_reads, 0) AS reads, known IS NOT NULL AS known
  FROM unfiltered_peaks FULL JOIN known_junctions USING (seqname, start_pos, end_pos)
)
SELECT seqname, i.start_pos, i.end_pos, i.reads AS own_reads, c.start_pos AS suggested_start,
       c.end_pos AS suggested_end, c.reads AS suggested_reads, c.known AS already_annotated
FROM evidence i JOIN evidence c USING (seqname)
WHERE i.known AND abs(c.start_pos - i.start_pos) <= 30 AND abs(c.end_pos - i.end_pos) <= 30
  AND c.reads >= 5 AND c.reads >= 10 * i.reads
QUALIFY row_number() OVER (PARTITION BY seqname, i.start_pos, i.end_pos
                           ORDER BY c.reads DESC, c.start_pos, c.end_pos) = 1
