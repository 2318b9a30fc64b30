WITH exons AS (
  SELECT DISTINCT [seqname, gene_id] AS gene, start_pos AS low, end_pos AS high FROM exon_cds_table
), introns AS (
  SELECT [seqname, gene_id] AS gene, start_pos, end_pos, count(*) AS n_transcripts
  FROM intron_table GROUP BY ALL
), rivals AS (
  SELECT gene, a.start_pos, a.end_pos, a.end_pos = b.end_pos AS same_end,
         list_sort(CASE WHEN same_end THEN [a.start_pos, b.start_pos]
                        ELSE [a.end_pos, b.end_pos] END) AS gap
  FROM introns a JOIN introns b USING (gene)
  WHERE (a.start_pos = b.start_pos) <> (a.end_pos = b.end_pos)
), alternatives AS (
  SELECT gene, start_pos, end_pos, bool_or(same_end) AS starts, bool_or(NOT same_end) AS ends
  FROM rivals r
  WHERE NOT EXISTS (SELECT 1 FROM exons e
                    WHERE e.gene = r.gene AND gap[1] <= low AND high <= gap[2])
  GROUP BY ALL
)
SELECT gene[1] AS seqname, gene[2] AS gene_id, start_pos, end_pos, n_transcripts,
       n_transcripts = (SELECT count(DISTINCT transcript_id) FROM intron_table t
                        WHERE [t.seqname, t.gene_id] = i.gene) AS constitutive,
       EXISTS (SELECT 1 FROM exons e
               WHERE e.gene = i.gene AND i.start_pos <= low AND high <= i.end_pos) AS skips_exon,
       EXISTS (SELECT 1 FROM exons e
               WHERE e.gene = i.gene AND low < i.start_pos AND i.end_pos < high) AS retained,
       coalesce(starts, false) AS alt_start, coalesce(ends, false) AS alt_end
FROM introns i LEFT JOIN alternatives USING (gene, start_pos, end_pos)
