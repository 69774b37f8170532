-- Single-family listings withdrawn in each snapshot week, by SQL NOT IN.
WITH l AS (SELECT * FROM listing_snaps WHERE type = 'single_family'),
active AS (
  SELECT date, property_id FROM l
  UNION ALL
  SELECT date, property_id FROM pending_snaps WHERE type = 'single_family'),
weeks AS (SELECT DISTINCT date AS target_week FROM listing_snaps)
SELECT w.target_week, l.* FROM weeks w JOIN l ON l.date = w.target_week - 7
WHERE NOT EXISTS (SELECT 1 FROM active a WHERE a.date = w.target_week)
   OR (l.property_id IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM active a WHERE a.date = w.target_week AND a.property_id IS NULL)
       AND NOT EXISTS (SELECT 1 FROM active a WHERE a.date = w.target_week AND a.property_id = l.property_id))
