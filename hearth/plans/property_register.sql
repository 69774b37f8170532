-- One current record per group of property ids that share a parcel or an address.
-- The capital form of ß is SS.
WITH RECURSIVE facts AS (
  SELECT 'l' AS kind, property_id, county_fips_code, parcel_number, street_address, zip, date, price
  FROM listing_snaps WHERE property_id IS NOT NULL
  UNION ALL
  SELECT 'p', property_id, county_fips_code, parcel_number, street_address, zip, date, price
  FROM pending_snaps WHERE property_id IS NOT NULL
  UNION ALL
  SELECT 's', property_id, county_fips_code, parcel_number, street_address, zip, date, NULL
  FROM sold_records WHERE property_id IS NOT NULL),
bare AS (
  SELECT *, regexp_replace(regexp_replace(trim(zip), '\.0$', ''), '^([0-9]{5})-[0-9]{4}$', '\1') AS z,
         regexp_replace(regexp_replace(trim(county_fips_code), '\.0$', ''), '^([0-9]{5})-[0-9]{4}$', '\1') AS f,
         nullif(replace(upper(trim(regexp_replace(street_address, '\s+', ' ', 'g'))), 'ẞ', 'SS'), '') AS street,
         nullif(upper(regexp_replace(parcel_number, '^\s+|\s+$', '', 'g')), '') AS parcel
  FROM facts),
clean AS (
  SELECT kind, property_id, date, price, street, parcel,
         CASE WHEN regexp_full_match(z, '[0-9]{1,4}') THEN lpad(z, 5, '0') ELSE z END AS z,
         CASE WHEN regexp_full_match(f, '[0-9]{1,4}') THEN lpad(f, 5, '0') ELSE f END AS f
  FROM bare),
keyed AS (
  SELECT DISTINCT property_id AS id, 'P' AS kind, f AS code, parcel AS value FROM clean
  WHERE f IS NOT NULL AND parcel IS NOT NULL
  UNION
  SELECT DISTINCT property_id, 'A', z, street FROM clean WHERE z IS NOT NULL AND street IS NOT NULL),
stars AS (SELECT id, MIN(id) OVER (PARTITION BY kind, code, value) AS centre FROM keyed),
links AS (
  SELECT id AS a, centre AS b FROM stars WHERE id <> centre
  UNION SELECT centre, id FROM stars WHERE id <> centre),
reach AS (
  SELECT DISTINCT property_id AS id, property_id AS other FROM facts
  UNION SELECT r.id, l.b FROM reach r JOIN links l ON r.other = l.a),
grouped AS (SELECT id, MIN(other) AS group_id FROM reach GROUP BY id),
members AS (SELECT group_id, list(id ORDER BY id) AS property_ids FROM grouped GROUP BY group_id),
dated AS (SELECT c.*, g.group_id FROM clean c JOIN grouped g ON c.property_id = g.id),
addresses AS (
  SELECT group_id, street, z, row_number() OVER (
    PARTITION BY group_id ORDER BY COUNT(*) DESC, street, z) AS place
  FROM dated WHERE street IS NOT NULL AND z IS NOT NULL GROUP BY group_id, street, z),
status AS (
  SELECT group_id, MAX(date) AS last_seen,
         COALESCE(bool_or(kind = 'l' AND date = (SELECT MAX(date) FROM listing_snaps)), false) AS listed,
         COALESCE(bool_or(kind = 'p' AND date = (SELECT MAX(date) FROM pending_snaps)), false) AS pending
  FROM dated GROUP BY group_id),
prices AS (
  SELECT group_id, MIN(price) AS asking_price FROM dated d
  WHERE date = (SELECT MAX(date) FROM dated e WHERE e.group_id = d.group_id AND e.price IS NOT NULL)
  GROUP BY group_id),
once AS (SELECT DISTINCT * EXCLUDE (load_date) FROM sold_records),
sold AS (SELECT g.group_id, o.date, o.sold_price FROM once o JOIN grouped g ON o.property_id = g.id),
last_day AS (SELECT group_id, COUNT(*) AS sales, MAX(date) AS last_sale FROM sold GROUP BY group_id),
last_price AS (
  SELECT s.group_id, MAX(s.sold_price) AS last_sold_price
  FROM sold s JOIN last_day d ON s.group_id = d.group_id AND s.date = d.last_sale GROUP BY s.group_id)
SELECT m.group_id, m.property_ids, a.street AS street_address, a.z AS zip, s.listed, s.pending, s.last_seen,
       p.asking_price, COALESCE(d.sales, 0)::BIGINT AS sales, d.last_sale, l.last_sold_price
FROM members m JOIN status s USING (group_id)
LEFT JOIN addresses a ON a.group_id = m.group_id AND a.place = 1
LEFT JOIN prices p ON p.group_id = m.group_id
LEFT JOIN last_day d ON d.group_id = m.group_id
LEFT JOIN last_price l ON l.group_id = m.group_id
