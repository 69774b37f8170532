-- Each stored column: position, Spark type name, declared NOT NULL, NULL count, conformance.
WITH c AS (
  SELECT table_name, CAST(ordinal_position - 1 AS INTEGER) AS position, column_name,
         CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string'
                        WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date' ELSE lower(data_type) END
           AS data_type
  FROM information_schema.columns
  WHERE table_name IN ('listing_snaps', 'pending_snaps', 'sold_records', 'zip_metros')),
n AS (
  SELECT 'listing_snaps' AS table_name, column_name, COUNT(*) FILTER (WHERE v IS NULL) AS null_count
  FROM (SELECT COLUMNS(*)::VARCHAR FROM listing_snaps) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
  GROUP BY column_name
  UNION ALL
  SELECT 'pending_snaps' AS table_name, column_name, COUNT(*) FILTER (WHERE v IS NULL) AS null_count
  FROM (SELECT COLUMNS(*)::VARCHAR FROM pending_snaps) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
  GROUP BY column_name
  UNION ALL
  SELECT 'sold_records' AS table_name, column_name, COUNT(*) FILTER (WHERE v IS NULL) AS null_count
  FROM (SELECT COLUMNS(*)::VARCHAR FROM sold_records) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
  GROUP BY column_name
  UNION ALL
  SELECT 'zip_metros' AS table_name, column_name, COUNT(*) FILTER (WHERE v IS NULL) AS null_count
  FROM (SELECT COLUMNS(*)::VARCHAR FROM zip_metros) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
  GROUP BY column_name)
SELECT c.table_name, c.position, c.column_name, c.data_type,
       ((c.table_name = 'listing_snaps' AND c.column_name IN ('date', 'listing_id')) OR (c.table_name = 'pending_snaps' AND c.column_name IN ('date', 'pending_id')) OR (c.table_name = 'sold_records' AND c.column_name IN ('date')) OR (c.table_name = 'zip_metros' AND c.column_name IN ('metro', 'zipcode'))) AS declared_not_null,
       n.null_count::BIGINT AS null_count,
       NOT (((c.table_name = 'listing_snaps' AND c.column_name IN ('date', 'listing_id')) OR (c.table_name = 'pending_snaps' AND c.column_name IN ('date', 'pending_id')) OR (c.table_name = 'sold_records' AND c.column_name IN ('date')) OR (c.table_name = 'zip_metros' AND c.column_name IN ('metro', 'zipcode'))) AND n.null_count > 0) AS conforms
FROM c JOIN n ON n.table_name = c.table_name AND n.column_name = c.column_name
