SELECT seqname, j.start_pos, j.end_pos,
       j.start_pos - min([abs(j.start_pos - k.start_pos), k.start_pos])[2] AS start_offset,
       j.end_pos - min([abs(j.end_pos - k.end_pos), k.end_pos])[2] AS end_offset, peak_reads
FROM (SELECT * FROM unfiltered_peaks
      ANTI JOIN known_junctions USING (seqname, start_pos, end_pos)) j
LEFT JOIN known_junctions k USING (seqname)
GROUP BY seqname, j.start_pos, j.end_pos, peak_reads
