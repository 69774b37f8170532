-- Per delivered weekly file: kind, date, header and line counts by outcome.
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
lines_pendings AS (
  SELECT feed_file, line_no,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: NULLIF(CASE WHEN length(f) >= 2 AND f LIKE '"%"'
                                 THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS fields
  FROM feed_lines WHERE starts_with(feed_file, 'pendings_') AND ends_with(feed_file, '.csv')),
heads_pendings AS (
  SELECT feed_file, fields AS raw_header, fields AS header FROM lines_pendings WHERE line_no = 1),
files_pendings AS (
  SELECT *, len(list_filter(header, lambda h: h IS NULL OR NOT list_contains(['date', 'property_id', 'pending_id', 'parcel_number', 'county_fips_code', 'street_address', 'city', 'state', 'zip', 'price', 'type', 'beds', 'baths', 'floor_size', 'lot_size', 'built_in', 'geo_lat', 'geo_long', 'days_on_market', 'agent_name', 'agent_email', 'agent_phone', 'agent_office', 'days_in_contract', 'load_date'], h))) > 0 AS unknown
  FROM heads_pendings),
typed_pendings AS (
  SELECT l.feed_file, l.line_no, h.unknown, l.fields, h.header, fields[list_position(header, 'property_id')] AS pid_text,
         CASE WHEN regexp_full_match(fields[list_position(header, 'date')], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(fields[list_position(header, 'date')] AS DATE) END AS date,
         CASE WHEN regexp_full_match(fields[list_position(header, 'property_id')], '-?[0-9]+') THEN try_cast(fields[list_position(header, 'property_id')] AS BIGINT) END AS property_id,
         CASE WHEN regexp_full_match(fields[list_position(header, 'pending_id')], '-?[0-9]+') THEN try_cast(fields[list_position(header, 'pending_id')] AS BIGINT) END AS pending_id,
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
         CASE WHEN regexp_full_match(fields[list_position(header, 'days_on_market')], '-?[0-9]+(\.0)?') THEN try_cast(regexp_replace(fields[list_position(header, 'days_on_market')], '\.0$', '') AS BIGINT) END AS days_on_market,
         fields[list_position(header, 'agent_name')] AS agent_name,
         fields[list_position(header, 'agent_email')] AS agent_email,
         fields[list_position(header, 'agent_phone')] AS agent_phone,
         fields[list_position(header, 'agent_office')] AS agent_office,
         CASE WHEN regexp_full_match(fields[list_position(header, 'days_in_contract')], '-?[0-9]+(\.0)?') THEN try_cast(regexp_replace(fields[list_position(header, 'days_in_contract')], '\.0$', '') AS BIGINT) END AS days_in_contract,
         DATE '2025-07-05' AS load_date
  FROM lines_pendings l JOIN files_pendings h USING (feed_file) WHERE l.line_no > 1),
parsed_pendings AS (
  SELECT *, CASE WHEN unknown THEN 'unknown_column' WHEN len(fields) <> len(header) THEN 'bad_shape' WHEN date IS NULL THEN 'bad_date' WHEN pending_id IS NULL THEN 'bad_key' WHEN pid_text IS NOT NULL AND property_id IS NULL THEN 'bad_property_id' END AS reason FROM typed_pendings),
lines_solds AS (
  SELECT feed_file, line_no,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: NULLIF(CASE WHEN length(f) >= 2 AND f LIKE '"%"'
                                 THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS fields
  FROM feed_lines WHERE starts_with(feed_file, 'solds_') AND ends_with(feed_file, '.csv')),
heads_solds AS (
  SELECT feed_file, fields AS raw_header, list_transform(fields, lambda h: CASE h WHEN 'listed_price' THEN 'list_price_initial' WHEN 'pending_price' THEN 'list_price_final' ELSE h END) AS header FROM lines_solds WHERE line_no = 1),
files_solds AS (
  SELECT *, len(list_filter(header, lambda h: h IS NULL OR NOT list_contains(['date', 'property_id', 'county_fips_code', 'parcel_number', 'street_address', 'city', 'state', 'zip', 'county', 'type', 'beds', 'baths', 'floor_size', 'lot_size', 'built_in', 'geo_lat', 'geo_long', 'estimated_value', 'sold_date', 'sold_price', 'list_price_initial', 'list_price_final', 'listed_on', 'pending_on', 'agent_name', 'agent_email', 'agent_phone', 'agent_office', 'load_date'], h))) > 0 AS unknown
  FROM heads_solds),
typed_solds AS (
  SELECT l.feed_file, l.line_no, h.unknown, l.fields, h.header, fields[list_position(header, 'property_id')] AS pid_text,
         CASE WHEN regexp_full_match(fields[list_position(header, 'date')], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(fields[list_position(header, 'date')] AS DATE) END AS date,
         CASE WHEN regexp_full_match(fields[list_position(header, 'property_id')], '-?[0-9]+') THEN try_cast(fields[list_position(header, 'property_id')] AS BIGINT) END AS property_id,
         CASE WHEN regexp_full_match(fields[list_position(header, 'county_fips_code')], '[0-9]+(\.0)?') THEN (CASE WHEN length(regexp_replace(fields[list_position(header, 'county_fips_code')], '\.0$', '')) < 5 THEN lpad(regexp_replace(fields[list_position(header, 'county_fips_code')], '\.0$', ''), 5, '0') ELSE regexp_replace(fields[list_position(header, 'county_fips_code')], '\.0$', '') END) ELSE fields[list_position(header, 'county_fips_code')] END AS county_fips_code,
         fields[list_position(header, 'parcel_number')] AS parcel_number,
         fields[list_position(header, 'street_address')] AS street_address,
         fields[list_position(header, 'city')] AS city,
         fields[list_position(header, 'state')] AS state,
         CASE WHEN regexp_full_match(fields[list_position(header, 'zip')], '[0-9]+(\.0)?') THEN (CASE WHEN length(regexp_replace(fields[list_position(header, 'zip')], '\.0$', '')) < 5 THEN lpad(regexp_replace(fields[list_position(header, 'zip')], '\.0$', ''), 5, '0') ELSE regexp_replace(fields[list_position(header, 'zip')], '\.0$', '') END) ELSE fields[list_position(header, 'zip')] END AS zip,
         fields[list_position(header, 'county')] AS county,
         fields[list_position(header, 'type')] AS type,
         CASE WHEN regexp_full_match(fields[list_position(header, 'beds')], '-?[0-9]+(\.0)?') THEN try_cast(regexp_replace(fields[list_position(header, 'beds')], '\.0$', '') AS BIGINT) END AS beds,
         try_cast(fields[list_position(header, 'baths')] AS DOUBLE) AS baths,
         CASE WHEN regexp_full_match(fields[list_position(header, 'floor_size')], '-?[0-9]+(\.0)?') THEN try_cast(regexp_replace(fields[list_position(header, 'floor_size')], '\.0$', '') AS BIGINT) END AS floor_size,
         CASE WHEN regexp_full_match(fields[list_position(header, 'lot_size')], '-?[0-9]+(\.0)?') THEN try_cast(regexp_replace(fields[list_position(header, 'lot_size')], '\.0$', '') AS BIGINT) END AS lot_size,
         CASE WHEN regexp_full_match(fields[list_position(header, 'built_in')], '-?[0-9]+(\.0)?') THEN try_cast(regexp_replace(fields[list_position(header, 'built_in')], '\.0$', '') AS BIGINT) END AS built_in,
         try_cast(fields[list_position(header, 'geo_lat')] AS DOUBLE) AS geo_lat,
         try_cast(fields[list_position(header, 'geo_long')] AS DOUBLE) AS geo_long,
         try_cast(fields[list_position(header, 'estimated_value')] AS DOUBLE) AS estimated_value,
         fields[list_position(header, 'sold_date')] AS sold_date,
         CASE WHEN regexp_full_match(fields[list_position(header, 'sold_price')], '-?[0-9]+(\.0)?') THEN try_cast(regexp_replace(fields[list_position(header, 'sold_price')], '\.0$', '') AS BIGINT) END AS sold_price,
         CASE WHEN regexp_full_match(fields[list_position(header, 'list_price_initial')], '-?[0-9]+(\.0)?') THEN try_cast(regexp_replace(fields[list_position(header, 'list_price_initial')], '\.0$', '') AS BIGINT) END AS list_price_initial,
         CASE WHEN regexp_full_match(fields[list_position(header, 'list_price_final')], '-?[0-9]+(\.0)?') THEN try_cast(regexp_replace(fields[list_position(header, 'list_price_final')], '\.0$', '') AS BIGINT) END AS list_price_final,
         fields[list_position(header, 'listed_on')] AS listed_on,
         fields[list_position(header, 'pending_on')] AS pending_on,
         fields[list_position(header, 'agent_name')] AS agent_name,
         fields[list_position(header, 'agent_email')] AS agent_email,
         fields[list_position(header, 'agent_phone')] AS agent_phone,
         fields[list_position(header, 'agent_office')] AS agent_office,
         DATE '2025-07-05' AS load_date
  FROM lines_solds l JOIN files_solds h USING (feed_file) WHERE l.line_no > 1),
parsed_solds AS (
  SELECT *, CASE WHEN unknown THEN 'unknown_column' WHEN len(fields) <> len(header) THEN 'bad_shape' WHEN date IS NULL THEN 'bad_date' WHEN pid_text IS NOT NULL AND property_id IS NULL THEN 'bad_property_id' END AS reason FROM typed_solds)
SELECT f.feed_file, 'listings' AS kind,
       try_cast(regexp_extract(f.feed_file, '^[a-z]+_([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS file_date,
       f.raw_header AS header,
       (SELECT COUNT(*) FROM parsed_listings p WHERE p.feed_file = f.feed_file)::BIGINT AS data_rows,
       f.unknown AS refused,
       (SELECT COUNT(*) FROM parsed_listings p WHERE p.feed_file = f.feed_file AND p.reason IS NULL)::BIGINT AS accepted_rows,
       (SELECT COUNT(*) FROM parsed_listings p WHERE p.feed_file = f.feed_file AND p.reason IS NOT NULL
          AND p.reason <> 'unknown_column')::BIGINT AS rejected_rows,
       COALESCE((SELECT COUNT(DISTINCT (p.date, p.listing_id)) FROM parsed_listings p WHERE p.feed_file = f.feed_file AND p.reason IS NULL), 0)::BIGINT AS distinct_keys
FROM files_listings f
UNION ALL
SELECT f.feed_file, 'pendings' AS kind,
       try_cast(regexp_extract(f.feed_file, '^[a-z]+_([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS file_date,
       f.raw_header AS header,
       (SELECT COUNT(*) FROM parsed_pendings p WHERE p.feed_file = f.feed_file)::BIGINT AS data_rows,
       f.unknown AS refused,
       (SELECT COUNT(*) FROM parsed_pendings p WHERE p.feed_file = f.feed_file AND p.reason IS NULL)::BIGINT AS accepted_rows,
       (SELECT COUNT(*) FROM parsed_pendings p WHERE p.feed_file = f.feed_file AND p.reason IS NOT NULL
          AND p.reason <> 'unknown_column')::BIGINT AS rejected_rows,
       COALESCE((SELECT COUNT(DISTINCT (p.date, p.pending_id)) FROM parsed_pendings p WHERE p.feed_file = f.feed_file AND p.reason IS NULL), 0)::BIGINT AS distinct_keys
FROM files_pendings f
UNION ALL
SELECT f.feed_file, 'solds' AS kind,
       try_cast(regexp_extract(f.feed_file, '^[a-z]+_([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS file_date,
       f.raw_header AS header,
       (SELECT COUNT(*) FROM parsed_solds p WHERE p.feed_file = f.feed_file)::BIGINT AS data_rows,
       f.unknown AS refused,
       (SELECT COUNT(*) FROM parsed_solds p WHERE p.feed_file = f.feed_file AND p.reason IS NULL)::BIGINT AS accepted_rows,
       (SELECT COUNT(*) FROM parsed_solds p WHERE p.feed_file = f.feed_file AND p.reason IS NOT NULL
          AND p.reason <> 'unknown_column')::BIGINT AS rejected_rows,
       NULL::BIGINT AS distinct_keys
FROM files_solds f
