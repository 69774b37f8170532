-- ZIP and FIPS values per table counted by textual form.
WITH v AS (
  SELECT 'listing_snaps' AS table_name, 'zip' AS column_name, zip AS value FROM listing_snaps
  UNION ALL SELECT 'listing_snaps', 'county_fips_code', county_fips_code FROM listing_snaps
  UNION ALL SELECT 'pending_snaps', 'zip', zip FROM pending_snaps
  UNION ALL SELECT 'pending_snaps', 'county_fips_code', county_fips_code FROM pending_snaps
  UNION ALL SELECT 'sold_records', 'zip', zip FROM sold_records
  UNION ALL SELECT 'sold_records', 'county_fips_code', county_fips_code FROM sold_records),
f AS (
  SELECT *, CASE WHEN value IS NULL THEN 'null'
    WHEN regexp_full_match(value, '[0-9]{5}') THEN 'five_digits'
    WHEN regexp_full_match(value, '[0-9]{1,4}') THEN 'short_digits'
    WHEN regexp_full_match(value, '[0-9]+\.0') THEN 'decimal_suffix'
    WHEN regexp_full_match(value, '[0-9]{5}-[0-9]{4}') THEN 'zip_plus4'
    ELSE 'other' END AS form
  FROM v)
SELECT table_name, column_name, form, COUNT(*)::BIGINT AS row_count, MIN(value) AS example
FROM f GROUP BY 1, 2, 3
