SELECT line_id, id, own_id AS exon_id,
       CASE WHEN regexp_full_match(split_part(own_id, '-', 2), '[0-9]{1,9}')
            THEN split_part(own_id, '-', 2)::INT END AS exon_number
FROM (SELECT *, CASE WHEN starts_with(id, 'exon-') THEN id[6:]
                     WHEN starts_with(id, 'CDS-') THEN id[5:] END AS own_id
      FROM described_records)
WHERE annotation_version[1] IN ('r', 'R') AND feature_type IN ('exon', 'CDS')
