-- Listing ZIPs absent from the mapping, and whether the normalized form matches.
WITH norm AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(c, '[0-9]{1,4}') THEN lpad(c, 5, '0') ELSE c END AS n
  FROM (SELECT CASE WHEN regexp_full_match(b, '[0-9]{5}-[0-9]{4}') THEN substr(b, 1, 5) ELSE b END AS c
        FROM (SELECT regexp_replace(trim(zipcode), '\.0$', '') AS b FROM zip_metros))),
z AS (
  SELECT zip, COUNT(*)::BIGINT AS listing_rows, MIN(date) AS first_date, MAX(date) AS last_date
  FROM listing_snaps WHERE zip IS NOT NULL AND zip NOT IN (SELECT zipcode FROM zip_metros)
  GROUP BY zip),
zn AS (
  SELECT z.*, CASE WHEN regexp_full_match(c, '[0-9]{1,4}') THEN lpad(c, 5, '0') ELSE c END AS n
  FROM (SELECT z.*, CASE WHEN regexp_full_match(b, '[0-9]{5}-[0-9]{4}') THEN substr(b, 1, 5) ELSE b END AS c
        FROM (SELECT z.*, regexp_replace(trim(zip), '\.0$', '') AS b FROM z) z) z)
SELECT zip, listing_rows, first_date, last_date, n IN (SELECT n FROM norm) AS fixable FROM zn
