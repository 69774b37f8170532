-- Withdrawn listings of week 2025-04-25 with every matching metro (all markets).
WITH l AS (SELECT * FROM listing_snaps WHERE type = 'single_family'),
p AS (SELECT * FROM pending_snaps WHERE type = 'single_family'),
active AS (
  SELECT property_id FROM l WHERE date = DATE '2025-04-25'
  UNION ALL
  SELECT property_id FROM p WHERE date = DATE '2025-04-25'),
w AS (SELECT * FROM l WHERE date = DATE '2025-04-18'
      AND property_id NOT IN (SELECT property_id FROM active))
SELECT w.*, COALESCE(z.metro, 'UNKNOWN') AS metro, z.display_name
FROM w LEFT JOIN zip_metros z ON z.zipcode = w.zip
