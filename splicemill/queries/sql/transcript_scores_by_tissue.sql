SELECT seqname, gene_id, transcript_id, tissue, start_pos, end_pos, reads AS unique_reads,
       reads / nullif(avg(reads) OVER gene, 0) AS rna2sj,
       reads / nullif(avg(reads) FILTER (cds_coverage = 'full') OVER gene, 0) AS rna2sj_cds
FROM (SELECT *, coalesce(unique_reads, 0) AS reads
      FROM intron_table CROSS JOIN (SELECT DISTINCT tissue FROM tissue_peaks)
      LEFT JOIN tissue_peaks USING (seqname, start_pos, end_pos, tissue))
WINDOW gene AS (PARTITION BY seqname, gene_id, tissue)
QUALIFY row_number() OVER (PARTITION BY seqname, gene_id, transcript_id, tissue
                           ORDER BY cds_coverage = 'none', reads, start_pos) = 1
