SELECT seqname, gene_id, transcript_id, ncds, rna2sj_cds,
       rank() OVER (ORDER BY rna2sj_cds DESC) AS score_rank,
       cume_dist() OVER (ORDER BY rna2sj_cds) AS overall_fraction,
       cume_dist() OVER (PARTITION BY ncds ORDER BY rna2sj_cds) AS peer_fraction
FROM transcript_scores WHERE rna2sj_cds IS NOT NULL
