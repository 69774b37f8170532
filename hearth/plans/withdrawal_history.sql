-- Single-family withdrawal rate per state for every listing snapshot week,
-- by per-week SQL NOT IN.
WITH l AS (SELECT * FROM listing_snaps WHERE type = 'single_family'),
p AS (SELECT * FROM pending_snaps WHERE type = 'single_family'),
weeks AS (SELECT DISTINCT date AS t FROM listing_snaps),
prior AS (SELECT weeks.t, l.* FROM weeks JOIN l ON l.date = CAST(weeks.t - INTERVAL 7 DAY AS DATE)),
flagged AS (
  SELECT prior.*, COALESCE(prior.property_id NOT IN (
      SELECT property_id FROM l WHERE l.date = prior.t
      UNION ALL SELECT property_id FROM p WHERE p.date = prior.t), FALSE) AS gone
  FROM prior)
SELECT t AS date, state, COUNT(*)::BIGINT AS prior_week_listings,
       (COUNT(*) FILTER (WHERE gone AND state IS NOT NULL))::BIGINT AS withdrawn_count,
       round_even((COUNT(*) FILTER (WHERE gone AND state IS NOT NULL)) / COUNT(*) * 100 * 100, 0) / 100
         AS withdrawal_percentage
FROM flagged GROUP BY t, state
