-- Per office of the contract that led to a sale: sales and median sale-to-list ratio.
WITH s AS (SELECT DISTINCT * EXCLUDE (load_date) FROM sold_records),
days AS (
  SELECT property_id, date, lag(date) OVER (PARTITION BY property_id ORDER BY date) AS previous
  FROM (SELECT DISTINCT property_id, date FROM s WHERE property_id IS NOT NULL)),
c AS (
  SELECT d.property_id, d.date, pending_id, start
  FROM days d JOIN (SELECT property_id, pending_id, min(date) AS start FROM pending_snaps GROUP BY 1, 2) t
    ON t.property_id = d.property_id AND start < d.date AND (previous IS NULL OR start >= previous)
  QUALIFY row_number() OVER (PARTITION BY d.property_id, d.date ORDER BY start DESC, pending_id) = 1)
SELECT p.agent_office, count(*) AS sales,
       median(1 + (s.sold_price - list_price_final) / NULLIF(list_price_final, 0)) AS median_sale_to_list_ratio
FROM s JOIN c USING (property_id, date)
JOIN pending_snaps p ON p.property_id = c.property_id AND p.pending_id = c.pending_id AND p.date = c.start
GROUP BY 1
