WITH genes AS (
  SELECT seqname, gene_id AS gene, min(start_pos) AS low, max(end_pos) AS high
  FROM gene_features WHERE gene_id IS NOT NULL GROUP BY ALL
), touched AS (
  SELECT j.seqname, start_pos, end_pos, count(gene) AS n_genes,
         first(gene ORDER BY high - low, gene) FILTER (low <= start_pos AND end_pos <= high)
           AS gene_id,
         bool_or(start_pos BETWEEN low AND high)
           AND bool_or(end_pos BETWEEN low AND high) AS anchored
  FROM unfiltered_peaks j
  LEFT JOIN genes g ON g.seqname = j.seqname AND low <= end_pos AND start_pos <= high
  GROUP BY 1, 2, 3
)
SELECT seqname, start_pos, end_pos,
       CASE WHEN gene_id IS NOT NULL THEN 'inside' WHEN anchored THEN 'bridging'
            WHEN n_genes > 0 THEN 'overlapping' ELSE 'intergenic' END AS placement,
       gene_id, n_genes
FROM touched
