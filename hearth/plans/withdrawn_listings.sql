-- Listings of 2025-04-18 (single-family) whose property is neither listed nor
-- pending on 2025-04-25, by SQL NOT IN.
WITH l AS (SELECT * FROM listing_snaps WHERE type = 'single_family'),
p AS (SELECT * FROM pending_snaps WHERE type = 'single_family'),
active AS (
  SELECT property_id FROM l WHERE date = DATE '2025-04-25'
  UNION ALL
  SELECT property_id FROM p WHERE date = DATE '2025-04-25')
SELECT * FROM l
WHERE date = DATE '2025-04-18' AND property_id NOT IN (SELECT property_id FROM active)
