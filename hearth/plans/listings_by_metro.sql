-- Single-family listing rows of 2025-04-18 per metro, once per mapping row.
SELECT COALESCE(z.metro, 'UNKNOWN') AS metro, COUNT(*)::BIGINT AS prior_week_listings
FROM listing_snaps l LEFT JOIN zip_metros z ON z.zipcode = l.zip
WHERE l.date = DATE '2025-04-18' AND l.type = 'single_family'
GROUP BY 1
