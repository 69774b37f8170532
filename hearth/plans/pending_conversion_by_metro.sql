-- Per month of each contract's first pending row and metro: contracts, those
-- with a later sale delivery of the property, rate, median days to it.
WITH f AS (
  SELECT * FROM pending_snaps QUALIFY row_number() OVER (PARTITION BY pending_id ORDER BY date) = 1),
c AS (
  SELECT f.date, f.zip,
         (SELECT MIN(s.date) FROM sold_records s
          WHERE s.property_id = f.property_id AND s.date >= f.date) - f.date AS days
  FROM f)
SELECT strftime(c.date, '%Y-%m') AS month, COALESCE(z.metro, 'UNKNOWN') AS metro,
       COUNT(*)::BIGINT AS new_pendings, COUNT(days)::BIGINT AS converted,
       COUNT(days) / COUNT(*) AS conversion_rate, median(days)::DOUBLE AS median_days_to_sale
FROM c LEFT JOIN zip_metros z ON z.zipcode = c.zip GROUP BY 1, 2
