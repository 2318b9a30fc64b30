WITH ratios AS (
  SELECT *, avg(unique_reads::DOUBLE) OVER gene AS gene_mean,
         avg(unique_reads::DOUBLE) FILTER (cds_coverage = 'full') OVER gene AS gene_mean_cds,
         unique_reads / nullif(gene_mean, 0) AS rna2sj,
         unique_reads / nullif(gene_mean_cds, 0) AS rna2sj_cds
  FROM (SELECT i.*, coalesce(p.unique_reads, 0) AS unique_reads, p.tissue
        FROM introns_of_all_releases i
        LEFT JOIN junction_peaks p USING (seqname, start_pos, end_pos))
  WINDOW gene AS (PARTITION BY annotation_version, seqname, gene_id)
), scaled AS (
  SELECT *,
         (rna2sj - min(rna2sj) OVER gene)
           / nullif(max(rna2sj) OVER gene - min(rna2sj) OVER gene, 0) AS norm_rna2sj,
         (rna2sj_cds - min(rna2sj_cds) OVER gene)
           / nullif(max(rna2sj_cds) OVER gene - min(rna2sj_cds) OVER gene, 0) AS norm_rna2sj_cds
  FROM ratios WINDOW gene AS (PARTITION BY annotation_version, seqname, gene_id)
)
SELECT annotation_version, seqname, gene_id, gene_name, gene_type, transcript_id, intron_number,
       start_pos, end_pos, nexons, ncds, unique_reads, tissue,
       round_even(COLUMNS('gene_mean|rna2sj') * 1e4, 0) / 1e4
FROM scaled
QUALIFY row_number() OVER (PARTITION BY annotation_version, seqname, gene_id, transcript_id
                           ORDER BY cds_coverage = 'none', unique_reads, start_pos) = 1
