SELECT *,
       (SELECT min(f.seqname) FROM gene_features f
        WHERE regexp_replace(f.seqname, '^chr', '') = regexp_replace(lost.seqname, '^chr', ''))
         AS suggested_seqname
FROM (SELECT sample_id, seqname, count(*) AS n_junctions, sum(reads)::BIGINT AS lost_reads
      FROM merged_rows ANTI JOIN gene_features USING (seqname) GROUP BY ALL) lost
