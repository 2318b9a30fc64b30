SELECT *, count(*) OVER transcript AS nexons,
       count(*) FILTER (cds_coverage <> 'none') OVER transcript AS ncds
FROM classed_exons
WINDOW transcript AS (PARTITION BY seqname, gene_id, transcript_id)
