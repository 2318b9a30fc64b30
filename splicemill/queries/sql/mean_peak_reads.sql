SELECT (SELECT count(*) FROM junction_peaks) AS n_junction_peaks,
       (SELECT round_even(avg(unique_reads::DOUBLE) * 1e3, 0) / 1e3 FROM junction_peaks)
         AS mean_junction_peak,
       (SELECT count(*) FROM tissue_peaks) AS n_tissue_peaks,
       (SELECT round_even(avg(unique_reads::DOUBLE) * 1e3, 0) / 1e3 FROM tissue_peaks)
         AS mean_tissue_peak
