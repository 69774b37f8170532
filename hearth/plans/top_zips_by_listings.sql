-- The 20 ZIPs with the most listing rows.
WITH z AS (
  SELECT zip, COUNT(*) AS n, COUNT(DISTINCT property_id) AS p FROM listing_snaps
  WHERE zip IS NOT NULL GROUP BY zip)
SELECT CAST(row_number() OVER (ORDER BY n DESC, zip) AS INTEGER) AS rank, zip,
       n::BIGINT AS listing_rows, n / (SELECT COUNT(*) FROM listing_snaps) AS share,
       p::BIGINT AS distinct_properties
FROM z ORDER BY n DESC, zip LIMIT 20
