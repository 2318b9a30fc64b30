SELECT seqname, gene_id, gene_name, gene_type, transcript_id, intron_number, start_pos, end_pos,
       nexons, ncds, unique_reads, tissue, COLUMNS('gene_mean|rna2sj')
FROM junction_scores SEMI JOIN eligible_introns USING (seqname, gene_id, transcript_id, start_pos)
QUALIFY row_number() OVER (PARTITION BY seqname, gene_id, transcript_id
                           ORDER BY unique_reads, start_pos) = 1
