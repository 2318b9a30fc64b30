WITH pooled AS (
  SELECT annotation_version, seqname, split_part(transcript_id, '.', 1) AS stable_id,
         coalesce(list_sort(list(DISTINCT start_pos || '-' || end_pos)
                            FILTER (feature_type = 'intron')), []) AS introns,
         list_sort(list(DISTINCT concat_ws('-', start_pos, end_pos, start_cds, end_cds,
                                           cds_coverage))
                   FILTER (feature_type = 'exon')) AS exons
  FROM complete_releases GROUP BY 1, 2, 3
)
SELECT seqname, stable_id,
       CASE WHEN a.exons IS NULL THEN 'added' WHEN b.exons IS NULL THEN 'removed'
            WHEN a.introns <> b.introns THEN 'introns' WHEN a.exons <> b.exons THEN 'exons'
       END AS change_kind,
       len([x FOR x IN coalesce(b.introns, []) IF NOT list_contains(coalesce(a.introns, []), x)])
         AS introns_gained,
       len([x FOR x IN coalesce(a.introns, []) IF NOT list_contains(coalesce(b.introns, []), x)])
         AS introns_lost
FROM (SELECT * FROM pooled WHERE annotation_version = 'g61') a
FULL JOIN (SELECT * FROM pooled WHERE annotation_version = 'g62') b USING (seqname, stable_id)
WHERE change_kind IS NOT NULL
