-- One row per sample and junction, with the greatest value of each column.
SELECT sample_id, seqname, start_pos, end_pos, count(*) AS copies, max(unique_reads) AS reads,
       max(multimapping_reads) AS ambiguous, max(annotated) AS annotated,
       max(intron_motif) AS intron_motif
FROM star_junctions GROUP BY ALL
