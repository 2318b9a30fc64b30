SELECT row_number() OVER (ORDER BY gene_id DESC, transcript_id, start_pos, end_pos, seqname)
         AS row_no,
       array_to_string(
         [CASE WHEN regexp_matches(field, '["\t\r\n]') THEN '"' || replace(field, '"', '""') || '"'
               ELSE coalesce(field, '') END
          FOR field IN [seqname, feature_type, start_pos::TEXT, end_pos::TEXT, strand, gene_id,
                        gene_name, gene_type, transcript_id, exon_id, exon_number::TEXT,
                        start_cds::TEXT, end_cds::TEXT, cds_coverage, intron_number::TEXT,
                        nexons::TEXT, ncds::TEXT]],
         chr(9)) AS line_text
FROM exons_and_introns
