-- The distinct junctions that are annotated introns.
SELECT DISTINCT seqname, start_pos, end_pos, true AS known FROM intron_table
