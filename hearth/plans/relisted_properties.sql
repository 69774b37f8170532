-- Listings of a property that start after another of its listings ended.
WITH s AS (
  SELECT property_id, listing_id, MIN(date) AS first_date, MAX(date) AS last_date,
         arg_min_null(price, date) AS first_price, arg_max_null(price, date) AS last_price
  FROM listing_snaps WHERE property_id IS NOT NULL GROUP BY 1, 2),
pairs AS (
  SELECT a.property_id, a.listing_id, a.first_date, a.first_price,
         b.listing_id AS previous_listing_id, b.last_date AS previous_last_date, b.last_price
  FROM s a JOIN s b ON a.property_id = b.property_id AND b.last_date < a.first_date
  QUALIFY row_number() OVER (PARTITION BY a.property_id, a.listing_id
                             ORDER BY b.last_date DESC, b.listing_id) = 1)
SELECT property_id, listing_id, first_date, previous_listing_id, previous_last_date,
       CAST(first_date - previous_last_date AS INTEGER) AS gap_days,
       first_price - last_price AS price_change
FROM pairs
