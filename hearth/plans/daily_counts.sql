-- Total and single-family rows per fact table and day.
SELECT 'listing_snaps' AS table_name, date AS day, COUNT(*)::BIGINT AS total_day,
       (COUNT(*) FILTER (WHERE type = 'single_family'))::BIGINT AS single_family_day
FROM listing_snaps GROUP BY date
UNION ALL
SELECT 'pending_snaps', date, COUNT(*)::BIGINT, (COUNT(*) FILTER (WHERE type = 'single_family'))::BIGINT
FROM pending_snaps GROUP BY date
UNION ALL
SELECT 'sold_records', date, COUNT(*)::BIGINT, (COUNT(*) FILTER (WHERE type = 'single_family'))::BIGINT
FROM sold_records GROUP BY date
