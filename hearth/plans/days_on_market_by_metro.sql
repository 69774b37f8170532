-- Per month and metro of each contract's first row: new contracts, median days on market.
WITH f AS (
  SELECT * FROM pending_snaps QUALIFY row_number() OVER (PARTITION BY pending_id ORDER BY date) = 1)
SELECT strftime(f.date, '%Y-%m') AS month, COALESCE(z.metro, 'UNKNOWN') AS metro,
       COUNT(*)::BIGINT AS new_pendings, median(f.days_on_market)::DOUBLE AS median_days_on_market
FROM f LEFT JOIN zip_metros z ON z.zipcode = f.zip GROUP BY 1, 2
