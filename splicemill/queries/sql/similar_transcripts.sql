SELECT * EXCLUDE (whole, coding), len(list_intersect(whole[1], whole[2])) AS n_shared,
       len(list_distinct(flatten(whole))) AS n_union
FROM dialect_pairs WHERE 5 * n_shared >= 3 * n_union
