-- Per snapshot date and state: single-family listings, median asking price,
-- the median seven days earlier and the change in percent.
WITH w AS (
  SELECT date, state, COUNT(*) AS n, median(price) AS m
  FROM listing_snaps WHERE type = 'single_family' GROUP BY 1, 2)
SELECT a.date, a.state, a.n::BIGINT AS listings, a.m AS median_price, b.m AS previous_median_price,
       CASE WHEN b.m IS NULL OR b.m = 0 THEN NULL ELSE (a.m - b.m) / b.m * 100 END AS change_pct
FROM w a LEFT JOIN w b ON b.date = a.date - 7 AND b.state IS NOT DISTINCT FROM a.state
