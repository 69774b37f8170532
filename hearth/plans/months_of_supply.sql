-- Per month and market: listings on the month's latest date over the month's sales.
WITH d AS (SELECT strftime(date, '%Y-%m') AS month, max(date) AS date FROM listing_snaps GROUP BY 1),
s AS (
  SELECT zip, strftime(CASE
  WHEN regexp_full_match(trim(sold_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?')
    THEN try_cast(substr(trim(sold_date), 1, 10) AS DATE)
  WHEN regexp_full_match(trim(sold_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    THEN try_cast(split_part(trim(sold_date), '/', 3) || '-' || lpad(split_part(trim(sold_date), '/', 1), 2, '0')
                  || '-' || lpad(split_part(trim(sold_date), '/', 2), 2, '0') AS DATE)
END, '%Y-%m') AS month
  FROM (SELECT DISTINCT * EXCLUDE (load_date) FROM sold_records)),
r AS (
  SELECT month, zip, 1 AS listed FROM listing_snaps JOIN d USING (date)
  UNION ALL SELECT month, zip, 0 FROM s WHERE month IN (SELECT month FROM d))
SELECT month, COALESCE(NULLIF(z.display_name, ''), z.metro, 'UNKNOWN') AS market_name,
       count(*) FILTER (listed = 1) AS active_listings, count(*) FILTER (listed = 0) AS sales,
       count(*) FILTER (listed = 1) / NULLIF(count(*) FILTER (listed = 0), 0) AS months_of_supply
FROM r LEFT JOIN zip_metros z ON z.zipcode = r.zip GROUP BY 1, 2
