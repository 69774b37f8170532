-- Delivered listing lines whose trimmed (date, property_id, listing_id)
-- repeats on another line, numbered in file order.
WITH lines AS (
  SELECT feed_file, line_no,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: NULLIF(CASE WHEN length(f) >= 2 AND f LIKE '"%"'
                                 THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS fields
  FROM feed_lines WHERE starts_with(feed_file, 'listings_') AND ends_with(feed_file, '.csv')),
heads AS (SELECT feed_file, fields AS header FROM lines WHERE line_no = 1),
b AS (
  SELECT l.feed_file, l.line_no,
         trim(COALESCE(fields[list_position(header, 'date')], '')) AS date, trim(COALESCE(fields[list_position(header, 'property_id')], '')) AS property_id,
         trim(COALESCE(fields[list_position(header, 'listing_id')], '')) AS listing_id, fields[list_position(header, 'price')] AS price
  FROM lines l JOIN heads h USING (feed_file) WHERE l.line_no > 1)
SELECT feed_file, line_no, date, property_id, listing_id, price,
       CAST(row_number() OVER (PARTITION BY date, property_id, listing_id ORDER BY feed_file, line_no) AS INTEGER) AS dupe
FROM b
QUALIFY COUNT(*) OVER (PARTITION BY date, property_id, listing_id) > 1
