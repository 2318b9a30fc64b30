SELECT annotation_version, line_id, seqname, feature_type, start_pos, end_pos, strand,
       gene_id, gene_name, gene_type,
       unnest(CASE WHEN r.transcript_id IS NULL THEN list_distinct(parents)
                   ELSE [r.transcript_id] END) AS transcript_id,
       exon_id,
       CASE WHEN regexp_full_match(r.exon_number, '[0-9]{1,9}')
            THEN r.exon_number::INT END AS exon_number
FROM described_records r
WHERE annotation_version[1] NOT IN ('r', 'R') AND feature_type IN ('exon', 'CDS')
