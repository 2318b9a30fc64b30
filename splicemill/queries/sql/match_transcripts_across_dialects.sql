SELECT * EXCLUDE (whole, coding),
       CASE WHEN whole[1] = whole[2] THEN 'all_introns' ELSE 'coding_introns' END AS match_kind,
       len(CASE WHEN whole[1] = whole[2] THEN whole[1] ELSE coding[1] END) AS n_introns
FROM dialect_pairs WHERE whole[1] = whole[2] OR coding[1] = coding[2]
