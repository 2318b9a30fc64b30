-- Transcript scores from the pre-labelled file, from the cohort with the new batch added or without
-- its suspect samples, and from the peaks that the coordinate-only key leaves.
WITH peaks AS (
  SELECT * FROM (
    SELECT 'labelled' AS evidence, seqname, start_pos, end_pos, unique_reads, tissue
    FROM scan_labelled_junctions WHERE problem IS NULL
    UNION ALL
    SELECT 'enlarged', * EXCLUDE (sample_id) FROM observations_with_new_batch
    UNION ALL
    SELECT 'trusted', * EXCLUDE (sample_id) FROM observations
    WHERE sample_id NOT IN (SELECT sample_id FROM suspect_sample_labels WHERE suspect)
    UNION ALL
    SELECT 'legacy', * EXCLUDE (peak_kind, lost_sequences) FROM coordinate_only_peaks
    WHERE peak_kind = 'position')
  QUALIFY row_number() OVER (PARTITION BY evidence, seqname, start_pos, end_pos
                             ORDER BY unique_reads DESC, tissue) = 1
), ratios AS (
  SELECT *, avg(unique_reads::DOUBLE) OVER gene AS gene_mean,
         avg(unique_reads::DOUBLE) FILTER (cds_coverage = 'full') OVER gene AS gene_mean_cds,
         unique_reads / nullif(gene_mean, 0) AS rna2sj,
         unique_reads / nullif(gene_mean_cds, 0) AS rna2sj_cds
  FROM (SELECT i.*, coalesce(p.unique_reads, 0) AS unique_reads, p.tissue
        FROM (SELECT *, unnest(['labelled', 'enlarged', 'trusted', 'legacy']) AS evidence
              FROM intron_table) i
        LEFT JOIN peaks p USING (evidence, seqname, start_pos, end_pos))
  WINDOW gene AS (PARTITION BY evidence, seqname, gene_id)
), scaled AS (
  SELECT *,
         (rna2sj - min(rna2sj) OVER gene)
           / nullif(max(rna2sj) OVER gene - min(rna2sj) OVER gene, 0) AS norm_rna2sj,
         (rna2sj_cds - min(rna2sj_cds) OVER gene)
           / nullif(max(rna2sj_cds) OVER gene - min(rna2sj_cds) OVER gene, 0) AS norm_rna2sj_cds
  FROM ratios WINDOW gene AS (PARTITION BY evidence, seqname, gene_id)
)
SELECT evidence, seqname, gene_id, gene_name, gene_type, transcript_id, nexons, ncds,
       unique_reads, tissue, round_even(COLUMNS('gene_mean|rna2sj') * 1e4, 0) / 1e4
FROM scaled
QUALIFY row_number() OVER (PARTITION BY evidence, seqname, gene_id, transcript_id
                           ORDER BY cds_coverage = 'none', unique_reads, start_pos) = 1
