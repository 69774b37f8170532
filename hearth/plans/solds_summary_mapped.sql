-- Monthly sales per mapped market and type with the unbounded mean ratio.
WITH s AS (
  SELECT *, strftime(CASE
  WHEN regexp_full_match(trim(sold_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?')
    THEN try_cast(substr(trim(sold_date), 1, 10) AS DATE)
  WHEN regexp_full_match(trim(sold_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    THEN try_cast(split_part(trim(sold_date), '/', 3) || '-' || lpad(split_part(trim(sold_date), '/', 1), 2, '0')
                  || '-' || lpad(split_part(trim(sold_date), '/', 2), 2, '0') AS DATE)
END, '%Y-%m') AS sold_month,
         1 + (sold_price - list_price_final) / NULLIF(list_price_final, 0) AS r
  FROM sold_records),
j AS (
  SELECT s.*, COALESCE(NULLIF(z.display_name, ''), z.metro) AS market_name
  FROM s JOIN zip_metros z ON z.zipcode = s.zip
  WHERE s.sold_month IS NOT NULL AND s.type IS NOT NULL)
SELECT sold_month, market_name, type, COUNT(*)::BIGINT AS sold_count,
       median(sold_price) AS median_sold_price, avg(r) AS average_sale_to_list_ratio
FROM j GROUP BY 1, 2, 3
