-- Sales per month after joining every matching mapping row (unmatched once).
WITH s AS (
  SELECT *, strftime(CASE
  WHEN regexp_full_match(trim(sold_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?')
    THEN try_cast(substr(trim(sold_date), 1, 10) AS DATE)
  WHEN regexp_full_match(trim(sold_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    THEN try_cast(split_part(trim(sold_date), '/', 3) || '-' || lpad(split_part(trim(sold_date), '/', 1), 2, '0')
                  || '-' || lpad(split_part(trim(sold_date), '/', 2), 2, '0') AS DATE)
END, '%Y-%m') AS sold_month FROM sold_records)
SELECT sold_month, COUNT(*)::BIGINT AS sold_count
FROM s LEFT JOIN zip_metros z ON z.zipcode = s.zip
WHERE sold_month IS NOT NULL GROUP BY 1
