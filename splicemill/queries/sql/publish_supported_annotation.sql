-- Starts from the unsupported records, and keeps adding those whose parents have all gone.
WITH RECURSIVE scored AS (
  SELECT r.*, s.unique_reads, s.rna2sj_cds
  FROM described_records r
  LEFT JOIN score_all_releases s USING (annotation_version, seqname, transcript_id)
  QUALIFY row_number() OVER (PARTITION BY r.line_id ORDER BY s.gene_id) = 1
), items AS (
  SELECT line_id, annotation_version, seqname, unnest(parents) AS id FROM scored
), links AS (
  SELECT items.line_id, id AS parent, scored.line_id AS parent_line
  FROM items JOIN scored USING (annotation_version, seqname, id)
), gone(line_id, outcome) USING KEY (line_id) AS (
  SELECT line_id, 'unsupported' FROM scored WHERE unique_reads = 0
  UNION ALL
  SELECT links.line_id, 'descendant'
  FROM links LEFT JOIN recurring.gone above ON above.line_id = links.parent_line
  WHERE links.line_id NOT IN (SELECT line_id FROM recurring.gone)
  GROUP BY links.line_id HAVING count(above.line_id) = count(*)
), emptied AS (
  SELECT parent_line AS line_id, 'emptied' AS outcome
  FROM links LEFT JOIN gone USING (line_id)
  WHERE parent_line NOT IN (SELECT line_id FROM links)
  GROUP BY parent_line HAVING count(gone.outcome) = count(*)
), judged AS (
  SELECT scored.*, coalesce(gone.outcome, emptied.outcome, 'kept') AS outcome
  FROM scored LEFT JOIN gone USING (line_id) LEFT JOIN emptied USING (line_id)
), losses AS (
  SELECT line_id, list(parent) AS lost
  FROM (SELECT links.line_id, parent
        FROM links JOIN judged ON judged.line_id = links.parent_line
        GROUP BY ALL HAVING NOT bool_or(outcome = 'kept'))
  GROUP BY line_id
)
SELECT line_id, annotation_version, outcome, unique_reads, rna2sj_cds,
       CASE WHEN outcome = 'kept'
            THEN [item FOR item IN coalesce(parents, [])
                  IF NOT list_contains(coalesce(lost, []), item)] END AS parents
FROM judged LEFT JOIN losses USING (line_id)
