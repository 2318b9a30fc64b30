SELECT peak_kind, seqname, start_pos, end_pos, unique_reads, tissue,
       count(DISTINCT seqname) OVER rivals - 1 AS lost_sequences
FROM (SELECT *, unnest(['position', 'tissue']) AS peak_kind FROM tissue_peaks)
WINDOW rivals AS (PARTITION BY peak_kind, start_pos, end_pos,
                               CASE WHEN peak_kind = 'tissue' THEN tissue END)
QUALIFY row_number() OVER (rivals ORDER BY unique_reads DESC, tissue, seqname) = 1
