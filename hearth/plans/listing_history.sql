-- One row per listing and period without a change, and what changed at its start.
WITH r AS (
  SELECT *, row_number() OVER w AS n, list_filter([
    CASE WHEN property_id IS DISTINCT FROM lag(property_id) OVER w THEN 'property_id' END,
    CASE WHEN parcel_number IS DISTINCT FROM lag(parcel_number) OVER w THEN 'parcel_number' END,
    CASE WHEN county_fips_code IS DISTINCT FROM lag(county_fips_code) OVER w THEN 'county_fips_code' END,
    CASE WHEN street_address IS DISTINCT FROM lag(street_address) OVER w THEN 'street_address' END,
    CASE WHEN city IS DISTINCT FROM lag(city) OVER w THEN 'city' END,
    CASE WHEN state IS DISTINCT FROM lag(state) OVER w THEN 'state' END,
    CASE WHEN zip IS DISTINCT FROM lag(zip) OVER w THEN 'zip' END,
    CASE WHEN price IS DISTINCT FROM lag(price) OVER w THEN 'price' END,
    CASE WHEN type IS DISTINCT FROM lag(type) OVER w THEN 'type' END,
    CASE WHEN beds IS DISTINCT FROM lag(beds) OVER w THEN 'beds' END,
    CASE WHEN baths IS DISTINCT FROM lag(baths) OVER w THEN 'baths' END,
    CASE WHEN floor_size IS DISTINCT FROM lag(floor_size) OVER w THEN 'floor_size' END,
    CASE WHEN lot_size IS DISTINCT FROM lag(lot_size) OVER w THEN 'lot_size' END,
    CASE WHEN built_in IS DISTINCT FROM lag(built_in) OVER w THEN 'built_in' END,
    CASE WHEN geo_lat IS DISTINCT FROM lag(geo_lat) OVER w THEN 'geo_lat' END,
    CASE WHEN geo_long IS DISTINCT FROM lag(geo_long) OVER w THEN 'geo_long' END],
    lambda c: c IS NOT NULL) AS changed
  FROM listing_snaps WINDOW w AS (PARTITION BY listing_id ORDER BY date)),
v AS (
  SELECT *, sum(CASE WHEN n = 1 OR len(changed) > 0 THEN 1 ELSE 0 END)
            OVER (PARTITION BY listing_id ORDER BY date) AS version
  FROM r)
SELECT listing_id, version::INT AS version, min(date) AS valid_from, max(date) AS valid_to,
       count(*) AS snapshots,
       CASE WHEN version = 1 THEN []::VARCHAR[] ELSE arg_min(changed, date) END AS changed_columns,
       property_id, parcel_number, county_fips_code, street_address, city, state, zip, price,
       type, beds, baths, floor_size, lot_size, built_in, geo_lat, geo_long
FROM v GROUP BY listing_id, version, property_id, parcel_number, county_fips_code, street_address, city, state,
         zip, price, type, beds, baths, floor_size, lot_size, built_in, geo_lat, geo_long
