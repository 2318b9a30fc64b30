SELECT * EXCLUDE (intron_number, start_pos, end_pos) FROM located_transcript_scores
