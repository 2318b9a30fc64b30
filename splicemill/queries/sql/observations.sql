SELECT sample_id, seqname, start_pos, end_pos, unique_reads, tissue
FROM star_junctions JOIN sample_tissues USING (sample_id) WHERE annotated = 1
