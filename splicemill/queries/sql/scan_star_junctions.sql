SELECT line_id, sample_id, f[1] AS seqname, f[2]::BIGINT AS start_pos, f[3]::BIGINT AS end_pos,
       f[4]::INT AS nstrand, f[5]::INT AS intron_motif, f[6]::INT AS annotated,
       f[7]::BIGINT AS unique_reads, f[8]::BIGINT AS multimapping_reads, f[9]::INT AS overhang
FROM checked_star_lines WHERE problem IS NULL
