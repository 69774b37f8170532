-- Per week and state: listings, and those new since the week before.
WITH weeks AS (SELECT DISTINCT date FROM listing_snaps
               WHERE date - 7 IN (SELECT date FROM listing_snaps)),
seen AS (SELECT DISTINCT date + 7 AS date, property_id FROM (
           SELECT date, property_id FROM listing_snaps UNION ALL
           SELECT date, property_id FROM pending_snaps) WHERE property_id IS NOT NULL)
SELECT l.date, l.state, COUNT(*)::BIGINT AS current_listings,
       (COUNT(*) FILTER (WHERE l.property_id IS NOT NULL AND s.property_id IS NULL))::BIGINT
         AS new_listings
FROM listing_snaps l LEFT JOIN seen s ON s.date = l.date AND s.property_id = l.property_id
WHERE l.date IN (SELECT date FROM weeks) GROUP BY 1, 2
