-- The classed exons of every raw annotation version.
WITH coding AS (
  SELECT * EXCLUDE (line_id) FROM normalize_features
  WHERE gene_type = 'protein_coding' AND gene_id IS NOT NULL AND transcript_id IS NOT NULL
), paired AS (
  SELECT e.*, c.start_pos AS cds_from, c.end_pos AS cds_to
  FROM (SELECT * FROM coding WHERE feature_type = 'exon') e
  LEFT JOIN (SELECT * FROM coding WHERE feature_type = 'CDS') c
    ON c.annotation_version = e.annotation_version AND c.seqname = e.seqname
   AND c.gene_id = e.gene_id AND c.transcript_id = e.transcript_id
   AND c.strand IS NOT DISTINCT FROM e.strand AND c.gene_name IS NOT DISTINCT FROM e.gene_name
   AND CASE WHEN c.exon_id IS NULL OR c.exon_number IS NULL
            THEN e.start_pos <= c.start_pos AND c.end_pos <= e.end_pos
            ELSE c.exon_id = e.exon_id AND c.exon_number = e.exon_number END
  QUALIFY row_number() OVER (
    PARTITION BY e.annotation_version, e.seqname, e.gene_id, e.transcript_id, e.start_pos, e.end_pos
    ORDER BY c.start_pos, c.end_pos, e.exon_number, e.exon_id, e.strand, e.gene_name) = 1
)
SELECT * EXCLUDE (cds_from, cds_to),
       coalesce(cds_from, start_pos) AS start_cds, coalesce(cds_to, end_pos) AS end_cds,
       CASE WHEN cds_from IS NULL THEN 'none'
            WHEN cds_from = start_pos AND cds_to = end_pos THEN 'full'
            ELSE 'partial' END AS cds_coverage,
       count(*) OVER transcript AS nexons, count(cds_from) OVER transcript AS ncds
FROM paired
WINDOW transcript AS (PARTITION BY annotation_version, seqname, gene_id, transcript_id)
