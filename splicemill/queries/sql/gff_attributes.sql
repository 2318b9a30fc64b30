SELECT line_id, attr_key, decoded[1] AS attr_value, decoded[2:] AS attr_items
FROM (SELECT line_id, attr_key,
             [CASE WHEN regexp_full_match(text, '([^%]|%[0-9A-Fa-f]{2})*')
                   THEN try(url_decode(text)) ELSE text END
              FOR text IN list_prepend(raw, string_split(raw, ','))] AS decoded
      FROM raw_attributes)
