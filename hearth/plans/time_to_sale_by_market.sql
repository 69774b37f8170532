-- Per sale month and market: median days listed-to-sold and pending-to-sold.
WITH s AS (
  SELECT zip, CASE
  WHEN regexp_full_match(trim(sold_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?')
    THEN try_cast(substr(trim(sold_date), 1, 10) AS DATE)
  WHEN regexp_full_match(trim(sold_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    THEN try_cast(split_part(trim(sold_date), '/', 3) || '-' || lpad(split_part(trim(sold_date), '/', 1), 2, '0')
                  || '-' || lpad(split_part(trim(sold_date), '/', 2), 2, '0') AS DATE)
END AS sd, CASE
  WHEN regexp_full_match(trim(listed_on), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?')
    THEN try_cast(substr(trim(listed_on), 1, 10) AS DATE)
  WHEN regexp_full_match(trim(listed_on), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    THEN try_cast(split_part(trim(listed_on), '/', 3) || '-' || lpad(split_part(trim(listed_on), '/', 1), 2, '0')
                  || '-' || lpad(split_part(trim(listed_on), '/', 2), 2, '0') AS DATE)
END AS ld,
         CASE
  WHEN regexp_full_match(trim(pending_on), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?')
    THEN try_cast(substr(trim(pending_on), 1, 10) AS DATE)
  WHEN regexp_full_match(trim(pending_on), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    THEN try_cast(split_part(trim(pending_on), '/', 3) || '-' || lpad(split_part(trim(pending_on), '/', 1), 2, '0')
                  || '-' || lpad(split_part(trim(pending_on), '/', 2), 2, '0') AS DATE)
END AS pd
  FROM sold_records)
SELECT strftime(sd, '%Y-%m') AS sold_month,
       COALESCE(NULLIF(z.display_name, ''), COALESCE(z.metro, 'UNKNOWN')) AS market_name,
       COUNT(*)::BIGINT AS sales,
       median(sd - ld)::DOUBLE AS median_days_listed_to_sold,
       median(sd - pd)::DOUBLE AS median_days_pending_to_sold
FROM s LEFT JOIN zip_metros z ON z.zipcode = s.zip
WHERE sd IS NOT NULL AND ld IS NOT NULL AND pd IS NOT NULL GROUP BY 1, 2
