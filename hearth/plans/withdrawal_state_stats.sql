-- Withdrawal rate per state for week 2025-04-25, all markets.
WITH l AS (SELECT * FROM listing_snaps WHERE type = 'single_family'),
p AS (SELECT * FROM pending_snaps WHERE type = 'single_family'),
active AS (
  SELECT property_id FROM l WHERE date = DATE '2025-04-25'
  UNION ALL
  SELECT property_id FROM p WHERE date = DATE '2025-04-25'),
w AS (SELECT * FROM l WHERE date = DATE '2025-04-18'
      AND property_id NOT IN (SELECT property_id FROM active)),
wm AS (SELECT w.* FROM w LEFT JOIN zip_metros z ON z.zipcode = w.zip),
den AS (SELECT state, COUNT(*) AS n FROM l WHERE date = DATE '2025-04-18' GROUP BY state),
num AS (SELECT state, COUNT(*) AS c FROM wm WHERE state IS NOT NULL GROUP BY state)
SELECT den.state, den.n::BIGINT AS prior_week_listings,
       COALESCE(num.c, 0)::BIGINT AS withdrawn_count,
       round_even(COALESCE(num.c, 0) / den.n * 100 * 100, 0) / 100 AS withdrawal_percentage
FROM den LEFT JOIN num ON den.state = num.state
