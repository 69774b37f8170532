-- listing_snaps after loading the delivered listings files on 2025-07-05: the last
-- accepted line per (date, listing_id) replaces the stored row.
WITH lines_listings AS (
  SELECT feed_file, line_no,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: NULLIF(CASE WHEN length(f) >= 2 AND f LIKE '"%"'
                                 THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS fields
  FROM feed_lines WHERE starts_with(feed_file, 'listings_') AND ends_with(feed_file, '.csv')),
heads_listings AS (
  SELECT feed_file, fields AS raw_header, fields AS header FROM lines_listings WHERE line_no = 1),
files_listings AS (
  SELECT *, len(list_filter(header, lambda h: h IS NULL OR NOT list_contains(['date', 'property_id', 'listing_id', 'parcel_number', 'county_fips_code', 'street_address', 'city', 'state', 'zip', 'price', 'type', 'beds', 'baths', 'floor_size', 'lot_size', 'built_in', 'geo_lat', 'geo_long', 'load_date'], h))) > 0 AS unknown
  FROM heads_listings),
typed_listings AS (
  SELECT l.feed_file, l.line_no, h.unknown, l.fields, h.header, fields[list_position(header, 'property_id')] AS pid_text,
         CASE WHEN regexp_full_match(fields[list_position(header, 'date')], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(fields[list_position(header, 'date')] AS DATE) END AS date,
         CASE WHEN regexp_full_match(fields[list_position(header, 'property_id')], '-?[0-9]+') THEN try_cast(fields[list_position(header, 'property_id')] AS BIGINT) END AS property_id,
         CASE WHEN regexp_full_match(fields[list_position(header, 'listing_id')], '-?[0-9]+') THEN try_cast(fields[list_position(header, 'listing_id')] AS BIGINT) END AS listing_id,
         fields[list_position(header, 'parcel_number')] AS parcel_number,
         CASE WHEN regexp_full_match(fields[list_position(header, 'county_fips_code')], '[0-9]+(\.0)?') THEN (CASE WHEN length(regexp_replace(fields[list_position(header, 'county_fips_code')], '\.0$', '')) < 5 THEN lpad(regexp_replace(fields[list_position(header, 'county_fips_code')], '\.0$', ''), 5, '0') ELSE regexp_replace(fields[list_position(header, 'county_fips_code')], '\.0$', '') END) ELSE fields[list_position(header, 'county_fips_code')] END AS county_fips_code,
         fields[list_position(header, 'street_address')] AS street_address,
         fields[list_position(header, 'city')] AS city,
         fields[list_position(header, 'state')] AS state,
         CASE WHEN regexp_full_match(fields[list_position(header, 'zip')], '[0-9]+(\.0)?') THEN (CASE WHEN length(regexp_replace(fields[list_position(header, 'zip')], '\.0$', '')) < 5 THEN lpad(regexp_replace(fields[list_position(header, 'zip')], '\.0$', ''), 5, '0') ELSE regexp_replace(fields[list_position(header, 'zip')], '\.0$', '') END) ELSE fields[list_position(header, 'zip')] END AS zip,
         CASE WHEN regexp_full_match(fields[list_position(header, 'price')], '-?[0-9]+(\.0)?') THEN try_cast(regexp_replace(fields[list_position(header, 'price')], '\.0$', '') AS BIGINT) END AS price,
         fields[list_position(header, 'type')] AS type,
         CASE WHEN regexp_full_match(fields[list_position(header, 'beds')], '-?[0-9]+(\.0)?') THEN try_cast(regexp_replace(fields[list_position(header, 'beds')], '\.0$', '') AS BIGINT) END AS beds,
         try_cast(fields[list_position(header, 'baths')] AS DOUBLE) AS baths,
         CASE WHEN regexp_full_match(fields[list_position(header, 'floor_size')], '-?[0-9]+(\.0)?') THEN try_cast(regexp_replace(fields[list_position(header, 'floor_size')], '\.0$', '') AS BIGINT) END AS floor_size,
         CASE WHEN regexp_full_match(fields[list_position(header, 'lot_size')], '-?[0-9]+(\.0)?') THEN try_cast(regexp_replace(fields[list_position(header, 'lot_size')], '\.0$', '') AS BIGINT) END AS lot_size,
         CASE WHEN regexp_full_match(fields[list_position(header, 'built_in')], '-?[0-9]+(\.0)?') THEN try_cast(regexp_replace(fields[list_position(header, 'built_in')], '\.0$', '') AS BIGINT) END AS built_in,
         try_cast(fields[list_position(header, 'geo_lat')] AS DOUBLE) AS geo_lat,
         try_cast(fields[list_position(header, 'geo_long')] AS DOUBLE) AS geo_long,
         DATE '2025-07-05' AS load_date
  FROM lines_listings l JOIN files_listings h USING (feed_file) WHERE l.line_no > 1),
parsed_listings AS (
  SELECT *, CASE WHEN unknown THEN 'unknown_column' WHEN len(fields) <> len(header) THEN 'bad_shape' WHEN date IS NULL THEN 'bad_date' WHEN listing_id IS NULL THEN 'bad_key' WHEN pid_text IS NOT NULL AND property_id IS NULL THEN 'bad_property_id' END AS reason FROM typed_listings),
latest AS (
  SELECT * FROM parsed_listings WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY date, listing_id ORDER BY feed_file DESC, line_no DESC) = 1)
SELECT date, property_id, listing_id, parcel_number, county_fips_code, street_address, city, state, zip, price, type, beds, baths, floor_size, lot_size, built_in, geo_lat, geo_long, load_date FROM listing_snaps s
WHERE NOT EXISTS (SELECT 1 FROM latest n WHERE n.date = s.date AND n.listing_id = s.listing_id)
UNION ALL
SELECT date, property_id, listing_id, parcel_number, county_fips_code, street_address, city, state, zip, price, type, beds, baths, floor_size, lot_size, built_in, geo_lat, geo_long, load_date FROM latest
