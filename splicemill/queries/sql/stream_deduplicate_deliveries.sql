SELECT DISTINCT * EXCLUDE (arrived_at) FROM star_junctions
