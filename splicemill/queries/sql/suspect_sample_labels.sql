WITH means AS (
  SELECT c.sample_id, t.tissue AS partner_tissue, avg(correlation) AS mean
  FROM (SELECT sample_a AS sample_id, sample_b AS partner, correlation FROM sample_correlation
        UNION ALL SELECT sample_b, sample_a, correlation FROM sample_correlation) c
  JOIN sample_tissues t ON t.sample_id = c.partner
  GROUP BY ALL HAVING count(correlation) >= 3
)
SELECT sample_id, tissue, max(mean) FILTER (partner_tissue = tissue) AS own_mean,
       first(partner_tissue ORDER BY mean DESC, partner_tissue) FILTER (partner_tissue <> tissue)
         AS other_tissue,
       max(mean) FILTER (partner_tissue <> tissue) AS other_mean,
       coalesce(other_mean > own_mean, false) AS suspect
FROM sample_tissues SEMI JOIN star_junctions USING (sample_id) LEFT JOIN means USING (sample_id)
GROUP BY sample_id, tissue
