SELECT seqname, start_pos, end_pos, coalesce(nstrand, 0) AS nstrand, unique_reads, tissue
FROM star_junctions JOIN sample_tissues USING (sample_id) WHERE annotated = 1
