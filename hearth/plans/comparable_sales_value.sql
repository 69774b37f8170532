-- Every listing of the latest date compared with all recent sales: the median price per
-- square foot of the five nearest comparable ones, and any exactly as far as the fifth.
WITH active AS (SELECT * FROM listing_snaps WHERE date = (SELECT max(date) FROM listing_snaps)),
sales AS (
  SELECT DISTINCT * EXCLUDE (load_date) FROM sold_records
  WHERE date BETWEEN (SELECT max(date) FROM listing_snaps) - 90 AND (SELECT max(date) FROM listing_snaps)
    AND sold_price > 0 AND floor_size > 0),
pairs AS (
  SELECT l.listing_id, s.sold_price / s.floor_size AS per_sqft,
         2 * 6371 * asin(sqrt(least(1.0,
           sin(radians(s.geo_lat - l.geo_lat) / 2) * sin(radians(s.geo_lat - l.geo_lat) / 2)
           + cos(radians(l.geo_lat)) * cos(radians(s.geo_lat))
             * sin(radians(s.geo_long - l.geo_long) / 2) * sin(radians(s.geo_long - l.geo_long) / 2)))) AS km
  FROM active l JOIN sales s
    ON s.type = l.type AND abs(s.floor_size - l.floor_size) <= 0.2 * l.floor_size),
nearest AS (
  SELECT * FROM pairs WHERE km <= 10
  QUALIFY rank() OVER (PARTITION BY listing_id ORDER BY km) <= 5),
valued AS (
  SELECT listing_id, count(*) AS comparable_sales, median(per_sqft) AS median_price_per_sqft
  FROM nearest GROUP BY listing_id)
SELECT l.listing_id, l.property_id, l.price, coalesce(v.comparable_sales, 0) AS comparable_sales,
       v.median_price_per_sqft, v.median_price_per_sqft * l.floor_size AS comparable_value,
       l.price / (v.median_price_per_sqft * l.floor_size) AS asking_ratio
FROM active l LEFT JOIN valued v USING (listing_id)
