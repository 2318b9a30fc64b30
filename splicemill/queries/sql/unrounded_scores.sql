SELECT *,
       (rna2sj - min(rna2sj) OVER gene)
         / nullif(max(rna2sj) OVER gene - min(rna2sj) OVER gene, 0) AS norm_rna2sj,
       (rna2sj_cds - min(rna2sj_cds) OVER gene)
         / nullif(max(rna2sj_cds) OVER gene - min(rna2sj_cds) OVER gene, 0) AS norm_rna2sj_cds
FROM (SELECT i.*, gene_mean, gene_mean_cds, unique_reads / nullif(gene_mean, 0) AS rna2sj,
             unique_reads / nullif(gene_mean_cds, 0) AS rna2sj_cds
      FROM intron_reads i JOIN gene_means USING (seqname, gene_id))
WINDOW gene AS (PARTITION BY seqname, gene_id)
