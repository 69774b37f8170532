-- Single-family listing rows of 2025-04-18 per state.
SELECT state, COUNT(*)::BIGINT AS prior_week_listings
FROM listing_snaps
WHERE date = DATE '2025-04-18' AND type = 'single_family'
GROUP BY state
