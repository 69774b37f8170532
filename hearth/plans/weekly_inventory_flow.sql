-- Per week and state: where last week's listings went.
WITH weeks AS (SELECT DISTINCT date FROM listing_snaps
               WHERE date - 7 IN (SELECT date FROM listing_snaps)),
prior AS (SELECT date + 7 AS t, state, property_id FROM listing_snaps
          WHERE date + 7 IN (SELECT date FROM weeks)),
c AS (
  SELECT prior.*,
    CASE WHEN property_id IS NULL THEN 'null_id'
         WHEN EXISTS (SELECT 1 FROM listing_snaps l WHERE l.date = prior.t AND l.property_id = prior.property_id) THEN 'listed'
         WHEN EXISTS (SELECT 1 FROM pending_snaps p WHERE p.date = prior.t AND p.property_id = prior.property_id) THEN 'pending'
         ELSE 'withdrawn' END AS k
  FROM prior)
SELECT t AS date, state, COUNT(*)::BIGINT AS prior_week_listings,
       (COUNT(*) FILTER (WHERE k = 'listed'))::BIGINT AS listed,
       (COUNT(*) FILTER (WHERE k = 'pending'))::BIGINT AS pending,
       (COUNT(*) FILTER (WHERE k = 'withdrawn'))::BIGINT AS withdrawn,
       (COUNT(*) FILTER (WHERE k = 'null_id'))::BIGINT AS null_id
FROM c GROUP BY 1, 2
