-- Withdrawal rate per top metro (one with a display name) for week 2025-04-25.
WITH l AS (SELECT * FROM listing_snaps WHERE type = 'single_family'),
p AS (SELECT * FROM pending_snaps WHERE type = 'single_family'),
tops AS (SELECT DISTINCT metro FROM zip_metros WHERE display_name IS NOT NULL),
names AS (SELECT DISTINCT metro, display_name FROM zip_metros WHERE display_name IS NOT NULL),
active AS (
  SELECT property_id FROM l WHERE date = DATE '2025-04-25'
  UNION ALL
  SELECT property_id FROM p WHERE date = DATE '2025-04-25'),
w AS (SELECT * FROM l WHERE date = DATE '2025-04-18'
      AND property_id NOT IN (SELECT property_id FROM active)),
num AS (SELECT z.metro, COUNT(*) AS c
        FROM w JOIN zip_metros z ON z.zipcode = w.zip
        WHERE z.metro IN (SELECT metro FROM tops) GROUP BY 1),
den AS (SELECT z.metro, COUNT(*) AS n
        FROM l JOIN zip_metros z ON z.zipcode = l.zip
        WHERE l.date = DATE '2025-04-18' AND z.metro IN (SELECT metro FROM tops) GROUP BY 1)
SELECT den.metro, names.display_name, den.n::BIGINT AS prior_week_listings,
       COALESCE(num.c, 0)::BIGINT AS withdrawn_count,
       round_even(COALESCE(num.c, 0) / den.n * 100 * 100, 0) / 100 AS withdrawal_percentage
FROM den JOIN names ON names.metro = den.metro LEFT JOIN num ON den.metro = num.metro
