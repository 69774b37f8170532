-- Per date and metro: active listings, median price, pending listings, ratio.
WITH a AS (
  SELECT l.date, COALESCE(z.metro, 'UNKNOWN') AS metro, COUNT(*) AS n, median(l.price) AS m
  FROM listing_snaps l LEFT JOIN zip_metros z ON z.zipcode = l.zip GROUP BY 1, 2),
p AS (
  SELECT l.date, COALESCE(z.metro, 'UNKNOWN') AS metro, COUNT(*) AS n
  FROM pending_snaps l LEFT JOIN zip_metros z ON z.zipcode = l.zip GROUP BY 1, 2)
SELECT COALESCE(a.date, p.date) AS date, COALESCE(a.metro, p.metro) AS metro,
       COALESCE(a.n, 0)::BIGINT AS active_listings, a.m AS median_list_price,
       COALESCE(p.n, 0)::BIGINT AS pending_listings,
       CASE WHEN COALESCE(a.n, 0) = 0 THEN NULL ELSE COALESCE(p.n, 0) / a.n END AS pending_ratio
FROM a FULL JOIN p ON a.date = p.date AND a.metro = p.metro
