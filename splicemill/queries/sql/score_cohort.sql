SELECT * FROM transcript_scores
