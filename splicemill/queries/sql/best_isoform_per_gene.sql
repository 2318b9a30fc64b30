SELECT seqname, gene_id, transcript_id, unique_reads, rna2sj_cds,
       lead(transcript_id) OVER ranking AS runner_up_id,
       lead(unique_reads) OVER ranking AS runner_up_reads,
       count(*) OVER (PARTITION BY seqname, gene_id) AS n_candidates
FROM weakest_junctions WHERE cds_coverage = 'full'
WINDOW ranking AS (PARTITION BY seqname, gene_id
                   ORDER BY unique_reads DESC, n_eligible DESC, transcript_id)
QUALIFY row_number() OVER ranking = 1
