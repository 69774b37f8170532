-- Listing days where a property shows a type it lacked on its previous listing day.
WITH d AS (SELECT DISTINCT property_id, date FROM listing_snaps WHERE property_id IS NOT NULL),
seq AS (SELECT property_id, date, lag(date) OVER (PARTITION BY property_id ORDER BY date) AS prev
        FROM d),
t AS (SELECT DISTINCT property_id, date, type FROM listing_snaps
      WHERE property_id IS NOT NULL AND type IS NOT NULL)
SELECT t.property_id, t.date, t.type, seq.prev AS previous_date,
       (SELECT MIN(type) FROM t t2 WHERE t2.property_id = t.property_id AND t2.date = seq.prev)
         AS previous_type
FROM t JOIN seq ON seq.property_id = t.property_id AND seq.date = t.date
WHERE seq.prev IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM t t3 WHERE t3.property_id = t.property_id AND t3.date = seq.prev
    AND t3.type = t.type)
