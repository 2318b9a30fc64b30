SELECT seqname, gene_id, tissue, usual.transcript_id AS usual_id, usual.unique_reads AS usual_reads,
       rival.transcript_id AS rival_id, rival.unique_reads AS rival_reads
FROM (SELECT * FROM transcript_scores_by_tissue
      SEMI JOIN best_isoform_per_gene USING (seqname, gene_id, transcript_id)) usual
JOIN (SELECT * FROM transcript_scores_by_tissue
      ANTI JOIN noncoding_transcripts USING (seqname, gene_id, transcript_id)) rival
  USING (seqname, gene_id, tissue)
WHERE rival_id <> usual_id AND rival_reads >= 5 AND rival_reads >= 2 * usual_reads
QUALIFY row_number() OVER (PARTITION BY seqname, gene_id, tissue
                           ORDER BY rival_reads DESC, rival_id) = 1
