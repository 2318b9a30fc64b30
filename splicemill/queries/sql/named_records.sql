-- The record that each ID names.
SELECT * FROM described_records WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY annotation_version, seqname, id ORDER BY line_id) = 1
