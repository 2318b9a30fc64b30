WITH links AS (
  SELECT r.*, p.start_pos AS parent_start, p.end_pos AS parent_end
  FROM (SELECT *, unnest(parents) AS parent FROM described_records) r
  LEFT JOIN named_records p
    ON p.annotation_version = r.annotation_version AND p.seqname = r.seqname AND p.id = r.parent
)
SELECT line_id, 'malformed' AS problem, annotation_version
FROM gff_lines l
WHERE line_text <> '' AND NOT starts_with(line_text, '#')
  AND line_id NOT IN (SELECT line_id FROM gff_records)
  AND NOT EXISTS (SELECT 1 FROM gff_lines t
                  WHERE t.line_text = '##FASTA' AND t.file_path = l.file_path
                    AND t.line_id < l.line_id)
UNION
(SELECT line_id, 'repeated', annotation_version FROM gff_records
 QUALIFY line_id > min(line_id) OVER (PARTITION BY annotation_version, line_text))
UNION
SELECT line_id, 'bad_strand', annotation_version FROM scan_gff3 WHERE strand NOT IN ('+', '-', '?')
UNION
SELECT line_id, 'bad_phase', annotation_version FROM scan_gff3
WHERE feature_type = 'CDS' AND phase IS NULL
UNION
SELECT line_id, 'orphan', annotation_version FROM links WHERE parent_start IS NULL
UNION
SELECT line_id, 'outside_parent', annotation_version FROM links
WHERE start_pos < parent_start OR end_pos > parent_end
