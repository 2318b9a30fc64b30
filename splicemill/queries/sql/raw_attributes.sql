-- The first value of each attribute key, undecoded.
SELECT line_id, trim(split_part(piece, '=', 1), ' ') AS attr_key,
       arg_min(substr(piece, strpos(piece, '=') + 1), place) AS raw
FROM (SELECT line_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
      FROM (SELECT line_id, string_split(attributes, ';') AS pieces FROM scan_gff3))
WHERE contains(piece, '=') AND trim(split_part(piece, '=', 1), ' ') <> ''
GROUP BY ALL
