-- The delivered ZIP mapping as stored rows: values stripped, short ZIPs padded.
WITH m AS (
  SELECT l.line_no, l.fields, h.header FROM (
    SELECT feed_file, line_no, list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: NULLIF(CASE WHEN length(f) >= 2 AND f LIKE '"%"'
                                 THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS fields
    FROM feed_lines WHERE feed_file = 'zip_market_areas.csv') l
  JOIN (SELECT feed_file, list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: NULLIF(CASE WHEN length(f) >= 2 AND f LIKE '"%"'
                                 THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS header
        FROM feed_lines WHERE feed_file = 'zip_market_areas.csv' AND line_no = 1) h USING (feed_file)
  WHERE l.line_no > 1),
v AS (SELECT trim(COALESCE(fields[list_position(header, 'market_area')], fields[list_position(header, 'metro')])) AS metro,
             trim(fields[list_position(header, 'zipcode')]) AS z FROM m)
SELECT metro, CASE WHEN regexp_full_match(z, '[0-9]{1,4}') THEN lpad(z, 5, '0') ELSE z END AS zipcode,
       NULL::VARCHAR AS display_name
FROM v
