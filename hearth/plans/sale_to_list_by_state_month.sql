-- Per sale month and state: sales with a defined ratio, median ratio, share above list.
WITH s AS (
  SELECT *, strftime(CASE
  WHEN regexp_full_match(trim(sold_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?')
    THEN try_cast(substr(trim(sold_date), 1, 10) AS DATE)
  WHEN regexp_full_match(trim(sold_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    THEN try_cast(split_part(trim(sold_date), '/', 3) || '-' || lpad(split_part(trim(sold_date), '/', 1), 2, '0')
                  || '-' || lpad(split_part(trim(sold_date), '/', 2), 2, '0') AS DATE)
END, '%Y-%m') AS sold_month,
         1 + (sold_price - list_price_final) / NULLIF(list_price_final, 0) AS r
  FROM sold_records)
SELECT sold_month, state, COUNT(*)::BIGINT AS sales, median(r) AS median_ratio,
       avg(CASE WHEN r > 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS above_list_share
FROM s WHERE sold_month IS NOT NULL AND r IS NOT NULL GROUP BY 1, 2
