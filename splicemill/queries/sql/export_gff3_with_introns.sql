WITH exons AS (
  SELECT *, unnest(list_distinct(string_split(raw, ','))) AS parent
  FROM scan_gff3 JOIN raw_attributes USING (line_id)
  WHERE feature_type = 'exon' AND attr_key = 'Parent'
), gaps AS (
  SELECT *, max(end_pos) OVER chain + 1 AS gap_start, lead(start_pos) OVER chain - 1 AS gap_end
  FROM exons WHERE parent <> ''
  WINDOW chain AS (PARTITION BY annotation_version, seqname, parent
                   ORDER BY start_pos, end_pos, line_id)
)
SELECT annotation_version, line_text FROM gff_records WHERE f[3] <> 'intron'
UNION ALL
SELECT annotation_version,
       concat_ws(chr(9), seqname, '.', 'intron', gap_start, gap_end, '.', coalesce(strand, '.'),
                 '.', 'Parent=' || parent)
FROM gaps WHERE gap_start <= gap_end
