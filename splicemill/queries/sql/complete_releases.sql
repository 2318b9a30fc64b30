-- The exons and introns of every raw annotation version.
SELECT * EXCLUDE (nexons, ncds), nexons, ncds
FROM (SELECT * FROM exons_of_all_releases UNION ALL BY NAME SELECT * FROM introns_of_all_releases)
