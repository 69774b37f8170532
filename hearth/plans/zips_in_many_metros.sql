-- Mapping ZIPs with more than one distinct metro, and the listing rows they multiply.
WITH m AS (
  SELECT zipcode, list_sort(list_distinct(list(metro))) AS metros, COUNT(*)::BIGINT AS mapping_rows
  FROM zip_metros GROUP BY zipcode HAVING COUNT(DISTINCT metro) > 1)
SELECT m.zipcode, m.metros, m.mapping_rows,
       (SELECT COUNT(*) FROM listing_snaps l WHERE l.zip = m.zipcode)::BIGINT AS listing_rows
FROM m
