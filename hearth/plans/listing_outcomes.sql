-- Per listing id: span, weeks, outcome and whether the property later sold.
WITH per AS (
  SELECT listing_id,
         arg_max(property_id, date) FILTER (WHERE property_id IS NOT NULL) AS property_id,
         MIN(date) AS first_date, MAX(date) AS last_date, COUNT(DISTINCT date) AS weeks_listed
  FROM listing_snaps GROUP BY 1)
SELECT listing_id, property_id, first_date, last_date, weeks_listed::BIGINT AS weeks_listed,
  CASE WHEN last_date = (SELECT MAX(date) FROM listing_snaps) THEN 'active'
       WHEN property_id IS NOT NULL AND EXISTS (
         SELECT 1 FROM pending_snaps p WHERE p.property_id = per.property_id
           AND p.date BETWEEN per.first_date AND per.last_date + 7) THEN 'pending'
       ELSE 'gone' END AS outcome,
  property_id IS NOT NULL AND EXISTS (
    SELECT 1 FROM sold_records s WHERE s.property_id = per.property_id
      AND s.date >= per.first_date) AS sold
FROM per
