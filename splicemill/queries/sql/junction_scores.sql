SELECT * EXCLUDE (gene_mean, gene_mean_cds, rna2sj, rna2sj_cds, norm_rna2sj, norm_rna2sj_cds),
       round_even(COLUMNS('gene_mean|rna2sj') * 1e4, 0) / 1e4
FROM unrounded_scores
