SELECT seqname, gene_id, transcript_id, gene_name, intron_number, start_pos, end_pos, cds_coverage,
       unique_reads, tissue, rna2sj, rna2sj_cds, count(*) OVER transcript AS n_eligible,
       lead(unique_reads) OVER (transcript ORDER BY unique_reads, start_pos) AS next_reads
FROM junction_scores SEMI JOIN eligible_introns USING (seqname, gene_id, transcript_id, start_pos)
WINDOW transcript AS (PARTITION BY seqname, gene_id, transcript_id)
QUALIFY row_number() OVER (transcript ORDER BY unique_reads, start_pos) = 1
