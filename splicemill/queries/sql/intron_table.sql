SELECT * FROM (
  SELECT seqname, 'intron' AS feature_type,
         max(e.end_pos) OVER chain + 1 AS start_pos, lead(e.start_pos) OVER chain - 1 AS end_pos,
         strand, gene_id, gene_name, gene_type, transcript_id,
         CASE WHEN 'none' IN (e.cds_coverage, lead(e.cds_coverage) OVER chain) THEN 'none'
              ELSE 'full' END AS cds_coverage,
         CASE strand WHEN '+' THEN exon_number
                     WHEN '-' THEN lead(exon_number) OVER chain END AS intron_number,
         nexons, ncds
  FROM exon_cds_table e
  WINDOW chain AS (PARTITION BY seqname, gene_id, transcript_id ORDER BY e.start_pos, e.end_pos))
WHERE start_pos <= end_pos
