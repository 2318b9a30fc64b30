SELECT *, CASE WHEN n_scored = 0 THEN 'unscored' WHEN n_supported = 0 THEN 'none'
               WHEN n_supported = n_scored THEN 'all' ELSE 'some' END AS status
FROM (SELECT seqname, gene_id, count(DISTINCT transcript_id) AS n_transcripts,
             count(score) AS n_scored, count(*) FILTER (score >= 1) AS n_supported,
             count(DISTINCT intron) AS n_coding_introns,
             count(DISTINCT intron) FILTER (unique_reads = 0) AS n_unsupported_introns
      FROM (SELECT seqname, gene_id, transcript_id FROM exon_cds_table
            UNION ALL BY NAME
            SELECT seqname, gene_id, unique_reads AS score FROM transcript_scores
            UNION ALL BY NAME
            SELECT seqname, gene_id, [start_pos, end_pos] AS intron, unique_reads
            FROM intron_reads WHERE cds_coverage = 'full')
      GROUP BY seqname, gene_id)
