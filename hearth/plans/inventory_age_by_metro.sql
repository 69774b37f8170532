-- Per snapshot date, metro and weeks-on-market bucket: listing rows.
WITH a AS (
  SELECT date, zip, row_number() OVER (PARTITION BY listing_id ORDER BY date) AS w FROM listing_snaps)
SELECT a.date, COALESCE(z.metro, 'UNKNOWN') AS metro,
       CASE WHEN w = 1 THEN '1' WHEN w <= 4 THEN '2-4' WHEN w <= 12 THEN '5-12' ELSE '13+' END AS age_bucket,
       COUNT(*)::BIGINT AS listings
FROM a LEFT JOIN zip_metros z ON z.zipcode = a.zip GROUP BY 1, 2, 3
