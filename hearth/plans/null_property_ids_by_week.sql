-- Dates per fact table holding NULL property ids.
WITH v AS (
  SELECT 'listing_snaps' AS table_name, date, property_id FROM listing_snaps
  UNION ALL SELECT 'pending_snaps', date, property_id FROM pending_snaps
  UNION ALL SELECT 'sold_records', date, property_id FROM sold_records)
SELECT table_name, date, (COUNT(*) FILTER (WHERE property_id IS NULL))::BIGINT AS null_ids,
       COUNT(*)::BIGINT AS rows
FROM v GROUP BY 1, 2 HAVING COUNT(*) FILTER (WHERE property_id IS NULL) > 0
