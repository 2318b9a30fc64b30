SELECT tissue, junction_rank, seqname, start_pos, end_pos, unique_reads,
       coalesce(genes, []) AS gene_ids
FROM (SELECT *, (row_number() OVER (PARTITION BY tissue
                                    ORDER BY unique_reads DESC, seqname, start_pos, end_pos))::INT
                  AS junction_rank
      FROM tissue_peaks)
LEFT JOIN (SELECT seqname, start_pos, end_pos, list(DISTINCT gene_id ORDER BY gene_id) AS genes
           FROM intron_table GROUP BY ALL) USING (seqname, start_pos, end_pos)
WHERE junction_rank <= 100
