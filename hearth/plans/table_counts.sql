-- Total and single-family rows per fact table.
SELECT 'listing_snaps' AS table_name, COUNT(*)::BIGINT AS total_rows,
       (COUNT(*) FILTER (WHERE type = 'single_family'))::BIGINT AS single_family_rows FROM listing_snaps
UNION ALL
SELECT 'pending_snaps', COUNT(*)::BIGINT, (COUNT(*) FILTER (WHERE type = 'single_family'))::BIGINT FROM pending_snaps
UNION ALL
SELECT 'sold_records', COUNT(*)::BIGINT, (COUNT(*) FILTER (WHERE type = 'single_family'))::BIGINT FROM sold_records
