-- Rows of listing_snaps dated 2025-05-23, the count a delete removes.
SELECT 'listing_snaps' AS table_name, DATE '2025-05-23' AS day, COUNT(*)::BIGINT AS deleted_rows
FROM listing_snaps WHERE date = DATE '2025-05-23'
