-- Rows of the three tables whose street address contains 'juniper'.
SELECT 'listings' AS source, date, property_id, listing_id, parcel_number, county_fips_code,
       street_address, city, state, zip, price, type, beds, baths, floor_size, lot_size, built_in,
       geo_lat, geo_long, load_date, NULL::BIGINT AS pending_id, NULL::BIGINT AS days_on_market,
       NULL AS agent_name, NULL AS agent_email, NULL AS agent_phone, NULL AS agent_office,
       NULL::BIGINT AS days_in_contract, NULL AS county, NULL::DOUBLE AS estimated_value,
       NULL AS sold_date, NULL::BIGINT AS sold_price, NULL::BIGINT AS list_price_initial,
       NULL::BIGINT AS list_price_final, NULL AS listed_on, NULL AS pending_on
FROM listing_snaps WHERE lower(street_address) LIKE '%juniper%'
UNION ALL
SELECT 'pendings', date, property_id, NULL, parcel_number, county_fips_code, street_address, city,
       state, zip, price, type, beds, baths, floor_size, lot_size, built_in, geo_lat, geo_long,
       load_date, pending_id, days_on_market, agent_name, agent_email, agent_phone, agent_office,
       days_in_contract, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM pending_snaps WHERE lower(street_address) LIKE '%juniper%'
UNION ALL
SELECT 'solds', date, property_id, NULL, parcel_number, county_fips_code, street_address, city,
       state, zip, NULL, type, beds, baths, floor_size, lot_size, built_in, geo_lat, geo_long,
       load_date, NULL, NULL, agent_name, agent_email, agent_phone, agent_office, NULL, county,
       estimated_value, sold_date, sold_price, list_price_initial, list_price_final, listed_on,
       pending_on
FROM sold_records WHERE lower(street_address) LIKE '%juniper%'
