-- Single-family withdrawal rate per state for every snapshot week, where a
-- prior row is withdrawn when its non-NULL id is absent from the week's ids.
WITH l AS (SELECT * FROM listing_snaps WHERE type = 'single_family'),
p AS (SELECT * FROM pending_snaps WHERE type = 'single_family'),
weeks AS (SELECT DISTINCT date AS t FROM listing_snaps),
prior AS (SELECT weeks.t, l.* FROM weeks JOIN l ON l.date = CAST(weeks.t - INTERVAL 7 DAY AS DATE)),
ids AS (SELECT DISTINCT date, property_id FROM (
          SELECT date, property_id FROM l UNION ALL SELECT date, property_id FROM p)
        WHERE property_id IS NOT NULL),
flagged AS (
  SELECT prior.*, prior.property_id IS NOT NULL AND NOT EXISTS (
      SELECT 1 FROM ids WHERE ids.date = prior.t AND ids.property_id = prior.property_id) AS gone
  FROM prior)
SELECT t AS date, state, COUNT(*)::BIGINT AS prior_week_listings,
       (COUNT(*) FILTER (WHERE gone AND state IS NOT NULL))::BIGINT AS withdrawn_count,
       round_even((COUNT(*) FILTER (WHERE gone AND state IS NOT NULL)) / COUNT(*) * 100 * 100, 0) / 100
         AS withdrawal_percentage
FROM flagged GROUP BY t, state
