-- Per agent office of each contract's first pending row: contracts, those with
-- a later sale delivery of the property, the rate and the median days to it.
WITH f AS (
  SELECT * FROM pending_snaps QUALIFY row_number() OVER (PARTITION BY pending_id ORDER BY date) = 1),
c AS (
  SELECT f.agent_office,
         (SELECT MIN(s.date) FROM sold_records s
          WHERE s.property_id = f.property_id AND s.date >= f.date) - f.date AS days
  FROM f)
SELECT agent_office, COUNT(*)::BIGINT AS contracts, COUNT(days)::BIGINT AS converted,
       COUNT(days) / COUNT(*) AS conversion_rate, median(days)::DOUBLE AS median_days_to_sale
FROM c GROUP BY 1
