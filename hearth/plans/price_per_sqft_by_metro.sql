-- Per date and metro: median asking price per square foot.
SELECT l.date, COALESCE(z.metro, 'UNKNOWN') AS metro, COUNT(*)::BIGINT AS listings,
       median(l.price / l.floor_size) AS median_price_per_sqft
FROM listing_snaps l LEFT JOIN zip_metros z ON z.zipcode = l.zip
WHERE l.price IS NOT NULL AND l.floor_size > 0 GROUP BY 1, 2
