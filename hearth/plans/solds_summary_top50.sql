-- Monthly sales per top market (non-empty display name) and type.
WITH s AS (
  SELECT *, strftime(CASE
  WHEN regexp_full_match(trim(sold_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?')
    THEN try_cast(substr(trim(sold_date), 1, 10) AS DATE)
  WHEN regexp_full_match(trim(sold_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    THEN try_cast(split_part(trim(sold_date), '/', 3) || '-' || lpad(split_part(trim(sold_date), '/', 1), 2, '0')
                  || '-' || lpad(split_part(trim(sold_date), '/', 2), 2, '0') AS DATE)
END, '%Y-%m') AS sold_month FROM sold_records),
j AS (
  SELECT s.*, z.display_name AS market_name
  FROM s JOIN zip_metros z ON z.zipcode = s.zip
  WHERE s.sold_month IS NOT NULL AND s.type IS NOT NULL
    AND z.display_name IS NOT NULL AND z.display_name <> '')
SELECT sold_month, market_name, type, median(sold_price) AS median_sold_price,
       COUNT(*)::BIGINT AS sold_count
FROM j GROUP BY 1, 2, 3
