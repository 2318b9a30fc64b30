SELECT * EXCLUDE (evidence) FROM scores_from_other_evidence WHERE evidence = 'labelled'
