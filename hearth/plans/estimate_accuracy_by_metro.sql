-- Per sale month and metro: median absolute % error of the estimate, share within 5%.
WITH s AS (
  SELECT *, strftime(CASE
  WHEN regexp_full_match(trim(sold_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?')
    THEN try_cast(substr(trim(sold_date), 1, 10) AS DATE)
  WHEN regexp_full_match(trim(sold_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    THEN try_cast(split_part(trim(sold_date), '/', 3) || '-' || lpad(split_part(trim(sold_date), '/', 1), 2, '0')
                  || '-' || lpad(split_part(trim(sold_date), '/', 2), 2, '0') AS DATE)
END, '%Y-%m') AS sold_month,
         abs(estimated_value - sold_price) / sold_price * 100 AS e
  FROM sold_records WHERE estimated_value IS NOT NULL AND sold_price > 0)
SELECT sold_month, COALESCE(z.metro, 'UNKNOWN') AS metro, COUNT(*)::BIGINT AS sales,
       median(e) AS median_abs_pct_error,
       avg(CASE WHEN e <= 5 THEN 1.0 ELSE 0.0 END)::DOUBLE AS within_5pct_share
FROM s LEFT JOIN zip_metros z ON z.zipcode = s.zip
WHERE sold_month IS NOT NULL GROUP BY 1, 2
