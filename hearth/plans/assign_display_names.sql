-- Each mapping row with the display name of the last pattern its metro matches.
WITH n AS (
  SELECT l.line_no, l.fields, h.header FROM (
    SELECT feed_file, line_no, list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: NULLIF(CASE WHEN length(f) >= 2 AND f LIKE '"%"'
                                 THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS fields
    FROM feed_lines WHERE feed_file = 'metros_msa.csv') l
  JOIN (SELECT feed_file, list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: NULLIF(CASE WHEN length(f) >= 2 AND f LIKE '"%"'
                                 THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS header
        FROM feed_lines WHERE feed_file = 'metros_msa.csv' AND line_no = 1) h USING (feed_file)
  WHERE l.line_no > 1),
p AS (SELECT line_no, fields[list_position(header, 'MSA name')] AS msa_name,
             fields[list_position(header, 'display name')] AS display_name FROM n)
SELECT z.metro, z.zipcode,
       CASE WHEN EXISTS (SELECT 1 FROM p WHERE lower(z.metro) LIKE '%' || lower(replace(p.msa_name, '\', '\\')) || '%' ESCAPE '\')
            THEN (SELECT p.display_name FROM p WHERE lower(z.metro) LIKE '%' || lower(replace(p.msa_name, '\', '\\')) || '%' ESCAPE '\' ORDER BY p.line_no DESC LIMIT 1)
            ELSE z.display_name END AS display_name
FROM zip_metros z
