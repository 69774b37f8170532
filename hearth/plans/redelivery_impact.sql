-- Stored values that loading the delivered listing files would blank, fill or change.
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
  QUALIFY row_number() OVER (PARTITION BY date, listing_id ORDER BY feed_file DESC, line_no DESC) = 1),
pairs AS (SELECT o, n FROM listing_snaps o JOIN latest n ON n.date = o.date AND n.listing_id = o.listing_id)
SELECT o.date AS date, 'property_id' AS column_name, count(*) AS replaced_rows, count(*) FILTER (o.property_id IS NOT NULL AND n.property_id IS NULL) AS blanked, count(*) FILTER (o.property_id IS NULL AND n.property_id IS NOT NULL) AS filled, count(*) FILTER (o.property_id <> n.property_id) AS changed FROM pairs GROUP BY o.date
UNION ALL
SELECT o.date AS date, 'parcel_number' AS column_name, count(*) AS replaced_rows, count(*) FILTER (o.parcel_number IS NOT NULL AND n.parcel_number IS NULL) AS blanked, count(*) FILTER (o.parcel_number IS NULL AND n.parcel_number IS NOT NULL) AS filled, count(*) FILTER (o.parcel_number <> n.parcel_number) AS changed FROM pairs GROUP BY o.date
UNION ALL
SELECT o.date AS date, 'county_fips_code' AS column_name, count(*) AS replaced_rows, count(*) FILTER (o.county_fips_code IS NOT NULL AND n.county_fips_code IS NULL) AS blanked, count(*) FILTER (o.county_fips_code IS NULL AND n.county_fips_code IS NOT NULL) AS filled, count(*) FILTER (o.county_fips_code <> n.county_fips_code) AS changed FROM pairs GROUP BY o.date
UNION ALL
SELECT o.date AS date, 'street_address' AS column_name, count(*) AS replaced_rows, count(*) FILTER (o.street_address IS NOT NULL AND n.street_address IS NULL) AS blanked, count(*) FILTER (o.street_address IS NULL AND n.street_address IS NOT NULL) AS filled, count(*) FILTER (o.street_address <> n.street_address) AS changed FROM pairs GROUP BY o.date
UNION ALL
SELECT o.date AS date, 'city' AS column_name, count(*) AS replaced_rows, count(*) FILTER (o.city IS NOT NULL AND n.city IS NULL) AS blanked, count(*) FILTER (o.city IS NULL AND n.city IS NOT NULL) AS filled, count(*) FILTER (o.city <> n.city) AS changed FROM pairs GROUP BY o.date
UNION ALL
SELECT o.date AS date, 'state' AS column_name, count(*) AS replaced_rows, count(*) FILTER (o.state IS NOT NULL AND n.state IS NULL) AS blanked, count(*) FILTER (o.state IS NULL AND n.state IS NOT NULL) AS filled, count(*) FILTER (o.state <> n.state) AS changed FROM pairs GROUP BY o.date
UNION ALL
SELECT o.date AS date, 'zip' AS column_name, count(*) AS replaced_rows, count(*) FILTER (o.zip IS NOT NULL AND n.zip IS NULL) AS blanked, count(*) FILTER (o.zip IS NULL AND n.zip IS NOT NULL) AS filled, count(*) FILTER (o.zip <> n.zip) AS changed FROM pairs GROUP BY o.date
UNION ALL
SELECT o.date AS date, 'price' AS column_name, count(*) AS replaced_rows, count(*) FILTER (o.price IS NOT NULL AND n.price IS NULL) AS blanked, count(*) FILTER (o.price IS NULL AND n.price IS NOT NULL) AS filled, count(*) FILTER (o.price <> n.price) AS changed FROM pairs GROUP BY o.date
UNION ALL
SELECT o.date AS date, 'type' AS column_name, count(*) AS replaced_rows, count(*) FILTER (o.type IS NOT NULL AND n.type IS NULL) AS blanked, count(*) FILTER (o.type IS NULL AND n.type IS NOT NULL) AS filled, count(*) FILTER (o.type <> n.type) AS changed FROM pairs GROUP BY o.date
UNION ALL
SELECT o.date AS date, 'beds' AS column_name, count(*) AS replaced_rows, count(*) FILTER (o.beds IS NOT NULL AND n.beds IS NULL) AS blanked, count(*) FILTER (o.beds IS NULL AND n.beds IS NOT NULL) AS filled, count(*) FILTER (o.beds <> n.beds) AS changed FROM pairs GROUP BY o.date
UNION ALL
SELECT o.date AS date, 'baths' AS column_name, count(*) AS replaced_rows, count(*) FILTER (o.baths IS NOT NULL AND n.baths IS NULL) AS blanked, count(*) FILTER (o.baths IS NULL AND n.baths IS NOT NULL) AS filled, count(*) FILTER (o.baths <> n.baths) AS changed FROM pairs GROUP BY o.date
UNION ALL
SELECT o.date AS date, 'floor_size' AS column_name, count(*) AS replaced_rows, count(*) FILTER (o.floor_size IS NOT NULL AND n.floor_size IS NULL) AS blanked, count(*) FILTER (o.floor_size IS NULL AND n.floor_size IS NOT NULL) AS filled, count(*) FILTER (o.floor_size <> n.floor_size) AS changed FROM pairs GROUP BY o.date
UNION ALL
SELECT o.date AS date, 'lot_size' AS column_name, count(*) AS replaced_rows, count(*) FILTER (o.lot_size IS NOT NULL AND n.lot_size IS NULL) AS blanked, count(*) FILTER (o.lot_size IS NULL AND n.lot_size IS NOT NULL) AS filled, count(*) FILTER (o.lot_size <> n.lot_size) AS changed FROM pairs GROUP BY o.date
UNION ALL
SELECT o.date AS date, 'built_in' AS column_name, count(*) AS replaced_rows, count(*) FILTER (o.built_in IS NOT NULL AND n.built_in IS NULL) AS blanked, count(*) FILTER (o.built_in IS NULL AND n.built_in IS NOT NULL) AS filled, count(*) FILTER (o.built_in <> n.built_in) AS changed FROM pairs GROUP BY o.date
UNION ALL
SELECT o.date AS date, 'geo_lat' AS column_name, count(*) AS replaced_rows, count(*) FILTER (o.geo_lat IS NOT NULL AND n.geo_lat IS NULL) AS blanked, count(*) FILTER (o.geo_lat IS NULL AND n.geo_lat IS NOT NULL) AS filled, count(*) FILTER (o.geo_lat <> n.geo_lat) AS changed FROM pairs GROUP BY o.date
UNION ALL
SELECT o.date AS date, 'geo_long' AS column_name, count(*) AS replaced_rows, count(*) FILTER (o.geo_long IS NOT NULL AND n.geo_long IS NULL) AS blanked, count(*) FILTER (o.geo_long IS NULL AND n.geo_long IS NOT NULL) AS filled, count(*) FILTER (o.geo_long <> n.geo_long) AS changed FROM pairs GROUP BY o.date
