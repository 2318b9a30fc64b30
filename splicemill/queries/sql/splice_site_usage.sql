SELECT *, total_reads / sum(total_reads) OVER at_start AS start_share,
       total_reads / sum(total_reads) OVER at_end AS end_share,
       count(*) OVER at_start AS start_choices, count(*) OVER at_end AS end_choices
FROM tissue_totals
WINDOW at_start AS (PARTITION BY tissue, seqname, start_pos),
       at_end AS (PARTITION BY tissue, seqname, end_pos)
