SELECT row_number() OVER (ORDER BY start_pos, end_pos, unique_reads DESC, seqname, tissue)
         AS row_no,
       array_to_string(
         [CASE WHEN regexp_matches(field, '["\t\r\n]') THEN '"' || replace(field, '"', '""') || '"'
               ELSE field END
          FOR field IN [seqname, start_pos::TEXT, end_pos::TEXT, unique_reads::TEXT, tissue]],
         chr(9)) AS line_text
FROM tissue_peaks
