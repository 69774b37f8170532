-- Latest date per fact table.
SELECT 'listing_snaps' AS table_name, MAX(date) AS most_recent FROM listing_snaps
UNION ALL SELECT 'pending_snaps', MAX(date) FROM pending_snaps
UNION ALL SELECT 'sold_records', MAX(date) FROM sold_records
