-- Per snapshot date and metro: listings priced both this week and exactly
-- seven days earlier, how many cut the price, the share, the median cut in %.
WITH c AS (
  SELECT a.date, a.zip, a.price, b.price AS prev,
         CASE WHEN a.price < b.price THEN (b.price - a.price) / b.price * 100 END AS cut
  FROM listing_snaps a JOIN listing_snaps b ON b.listing_id = a.listing_id AND b.date = a.date - 7
  WHERE a.price IS NOT NULL AND b.price IS NOT NULL)
SELECT c.date, COALESCE(z.metro, 'UNKNOWN') AS metro, COUNT(*)::BIGINT AS comparable_listings,
       (COUNT(*) FILTER (WHERE c.price < c.prev))::BIGINT AS price_cuts,
       (COUNT(*) FILTER (WHERE c.price < c.prev)) / COUNT(*) AS cut_share,
       median(cut) AS median_cut_pct
FROM c LEFT JOIN zip_metros z ON z.zipcode = c.zip GROUP BY 1, 2
