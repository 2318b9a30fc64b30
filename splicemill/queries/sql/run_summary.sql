SELECT (SELECT count(*) FROM gene_features WHERE feature_type IN ('exon', 'CDS')) AS n_features,
       (SELECT count(DISTINCT sample_id) FROM star_junctions) AS n_samples,
       (SELECT count(*) FROM exon_cds_table) AS n_exons,
       (SELECT count(*) FROM intron_table) AS n_introns,
       n_junction_peaks, n_tissue_peaks,
       (SELECT count(*) FROM transcript_scores) AS n_transcripts,
       mean_junction_peak, mean_tissue_peak
FROM mean_peak_reads
