-- Single-family withdrawal rate per metro for every snapshot week.
WITH l AS (SELECT * FROM listing_snaps WHERE type = 'single_family'),
p AS (SELECT * FROM pending_snaps WHERE type = 'single_family'),
weeks AS (SELECT DISTINCT date AS t FROM listing_snaps),
prior AS (SELECT weeks.t, l.* FROM weeks JOIN l ON l.date = CAST(weeks.t - INTERVAL 7 DAY AS DATE)),
flagged AS (
  SELECT prior.*, COALESCE(prior.property_id NOT IN (
      SELECT property_id FROM l WHERE l.date = prior.t
      UNION ALL SELECT property_id FROM p WHERE p.date = prior.t), FALSE) AS gone
  FROM prior),
joined AS (SELECT f.t, f.gone, COALESCE(z.metro, 'UNKNOWN') AS metro
           FROM flagged f LEFT JOIN zip_metros z ON z.zipcode = f.zip)
SELECT t AS date, metro, COUNT(*)::BIGINT AS prior_week_listings,
       (COUNT(*) FILTER (WHERE gone))::BIGINT AS withdrawn_count,
       round_even((COUNT(*) FILTER (WHERE gone)) / COUNT(*) * 100 * 100, 0) / 100
         AS withdrawal_percentage
FROM joined GROUP BY t, metro
