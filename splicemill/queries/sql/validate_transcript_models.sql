WITH parts AS (
  SELECT *, {'seqname': seqname, 'gene_id': gene_id, 'transcript_id': transcript_id} AS t
  FROM gene_features WHERE gene_id IS NOT NULL AND transcript_id IS NOT NULL
), exons AS (
  SELECT t, start_pos, end_pos, exon_number,
         bool_and(coalesce(strand, '') = '+') OVER (PARTITION BY t) AS plus,
         bool_and(coalesce(strand, '') = '-') OVER (PARTITION BY t) AS minus,
         dense_rank() OVER (PARTITION BY t ORDER BY start_pos, end_pos) AS upward,
         dense_rank() OVER (PARTITION BY t ORDER BY start_pos DESC, end_pos DESC) AS downward
  FROM parts WHERE feature_type = 'exon'
), cds AS (
  SELECT DISTINCT t, start_pos, end_pos FROM parts WHERE feature_type = 'CDS'
), faults AS (
  SELECT t, 'touching' AS problem FROM exons a JOIN exons b USING (t)
  WHERE a.upward < b.upward AND b.start_pos <= a.end_pos + 1
  UNION SELECT t, 'strand' FROM exons WHERE NOT plus AND NOT minus
  UNION SELECT t, 'numbering' FROM exons
        WHERE (plus AND exon_number IS DISTINCT FROM upward)
           OR (minus AND exon_number IS DISTINCT FROM downward)
  UNION SELECT t, 'stray_cds' FROM cds c
        WHERE NOT EXISTS (SELECT 1 FROM exons e WHERE e.t = c.t AND e.start_pos <= c.start_pos
                                                  AND c.end_pos <= e.end_pos)
  UNION SELECT t, 'frame' FROM cds GROUP BY t HAVING sum(end_pos - start_pos + 1) % 3 <> 0
)
SELECT t.seqname, t.gene_id, t.transcript_id, problem FROM faults
