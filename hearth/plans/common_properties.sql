-- Listings and pendings of 2025-04-25 fully outer joined on property and
-- address keys (NULL matches NULL), then every sale of the property.
WITH l AS (SELECT * FROM listing_snaps WHERE date = DATE '2025-04-25'),
p AS (SELECT * FROM pending_snaps WHERE date = DATE '2025-04-25'),
sides AS (
  SELECT COALESCE(l.date, p.date) AS date, COALESCE(l.property_id, p.property_id) AS property_id,
         l.listing_id, p.pending_id,
         COALESCE(l.county_fips_code, p.county_fips_code) AS county_fips_code,
         COALESCE(l.street_address, p.street_address) AS street_address,
         COALESCE(l.city, p.city) AS city, COALESCE(l.state, p.state) AS state,
         COALESCE(l.zip, p.zip) AS zip, l.price AS listing_price, p.price AS pending_price,
         p.days_in_contract
  FROM l FULL JOIN p
    ON l.date IS NOT DISTINCT FROM p.date AND l.property_id IS NOT DISTINCT FROM p.property_id
   AND l.county_fips_code IS NOT DISTINCT FROM p.county_fips_code
   AND l.street_address IS NOT DISTINCT FROM p.street_address
   AND l.city IS NOT DISTINCT FROM p.city AND l.state IS NOT DISTINCT FROM p.state
   AND l.zip IS NOT DISTINCT FROM p.zip)
SELECT sides.*, s.sold_date, s.sold_price
FROM sides LEFT JOIN sold_records s ON s.property_id IS NOT DISTINCT FROM sides.property_id
