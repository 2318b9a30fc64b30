SELECT seqname, start_pos, end_pos, unique_reads, tissue FROM observations
QUALIFY row_number() OVER (PARTITION BY seqname, start_pos, end_pos
                           ORDER BY unique_reads DESC, tissue) = 1
