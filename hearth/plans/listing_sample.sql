-- The five listing rows smallest in (date, listing_id).
SELECT * FROM listing_snaps ORDER BY date, listing_id LIMIT 5
