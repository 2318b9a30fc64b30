WITH children AS (
  SELECT *, unnest(list_distinct(parents)) AS parent_id,
         CASE WHEN starts_with(id, 'exon-') THEN id[6:]
              WHEN starts_with(id, 'CDS-') THEN id[5:] END AS own_id
  FROM described_records
  WHERE annotation_version[1] IN ('r', 'R') AND feature_type IN ('exon', 'CDS')
)
SELECT c.annotation_version, c.line_id, c.parent_id, c.seqname, c.feature_type,
       c.start_pos, c.end_pos, c.strand,
       coalesce(c.xref_gene_id, p.xref_gene_id, g.xref_gene_id) AS gene_id,
       coalesce(c.gene, p.gene, g.gene) AS gene_name,
       coalesce(c.gene_biotype, p.gene_biotype, g.gene_biotype) AS gene_type,
       coalesce(c.transcript_id, p.transcript_id, g.transcript_id) AS transcript_id,
       c.own_id AS exon_id,
       CASE WHEN regexp_full_match(split_part(c.own_id, '-', 2), '[0-9]{1,9}')
            THEN split_part(c.own_id, '-', 2)::INT END AS exon_number
FROM children c
LEFT JOIN named_records p
  ON p.annotation_version = c.annotation_version AND p.seqname = c.seqname AND p.id = c.parent_id
LEFT JOIN named_records g
  ON g.annotation_version = c.annotation_version AND g.seqname = c.seqname AND g.id = p.parents[1]
