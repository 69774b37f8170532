-- Missing weekly dates and off-cycle dates of the listing and pending tables.
WITH d AS (
  SELECT 'listing_snaps' AS table_name, date, COUNT(*) AS rows FROM listing_snaps GROUP BY 2
  UNION ALL SELECT 'pending_snaps', date, COUNT(*) FROM pending_snaps GROUP BY 2),
b AS (SELECT table_name, MIN(date) AS f, MAX(date) AS l FROM d GROUP BY 1),
cal AS (SELECT b.table_name, CAST(g.day AS DATE) AS date
        FROM b, LATERAL generate_series(CAST(b.f AS TIMESTAMP) + INTERVAL 7 DAY,
                                        CAST(b.l AS TIMESTAMP), INTERVAL 7 DAY) AS g(day))
SELECT table_name, date, 'missing' AS issue, 0::BIGINT AS rows FROM cal
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.table_name = cal.table_name AND d.date = cal.date)
UNION ALL
SELECT d.table_name, d.date, 'off_cycle', d.rows::BIGINT FROM d JOIN b USING (table_name)
WHERE (d.date - b.f) % 7 <> 0
