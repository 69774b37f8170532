-- Every sale with the listing and the contract that led to it.
WITH s AS (SELECT DISTINCT * EXCLUDE (load_date) FROM sold_records),
days AS (
  SELECT property_id, date, lag(date) OVER (PARTITION BY property_id ORDER BY date) AS previous
  FROM (SELECT DISTINCT property_id, date FROM s WHERE property_id IS NOT NULL)),
l AS (
  SELECT d.property_id, d.date, listing_id, start
  FROM days d JOIN (SELECT property_id, listing_id, min(date) AS start FROM listing_snaps GROUP BY 1, 2) t
    ON t.property_id = d.property_id AND start < d.date AND (previous IS NULL OR start >= previous)
  QUALIFY row_number() OVER (PARTITION BY d.property_id, d.date ORDER BY start DESC, listing_id) = 1),
c AS (
  SELECT d.property_id, d.date, pending_id, start
  FROM days d JOIN (SELECT property_id, pending_id, min(date) AS start FROM pending_snaps GROUP BY 1, 2) t
    ON t.property_id = d.property_id AND start < d.date AND (previous IS NULL OR start >= previous)
  QUALIFY row_number() OVER (PARTITION BY d.property_id, d.date ORDER BY start DESC, pending_id) = 1),
p AS (
  SELECT l.property_id, l.date, l.listing_id, l.start, t.date AS day, price,
         price < lag(price) OVER (PARTITION BY l.property_id, l.date ORDER BY t.date) AS cut
  FROM l JOIN listing_snaps t ON t.property_id = l.property_id AND t.listing_id = l.listing_id AND t.date < l.date),
h AS (
  SELECT property_id, date, listing_id, start, arg_min_null(price, day) AS first_price,
         arg_max_null(price, day) AS last_price, count(*) FILTER (cut) AS price_cuts
  FROM p GROUP BY 1, 2, 3, 4)
SELECT s.date, s.property_id, sold_date, sold_price, h.listing_id, h.start AS first_listed,
       first_price, last_price, price_cuts, pending_id, c.start AS first_pending
FROM s LEFT JOIN h ON h.property_id = s.property_id AND h.date = s.date
LEFT JOIN c ON c.property_id = s.property_id AND c.date = s.date
