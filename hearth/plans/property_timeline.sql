-- Per property id: listing, pending and sale history.
WITH ids AS (
  SELECT property_id FROM listing_snaps UNION SELECT property_id FROM pending_snaps
  UNION SELECT property_id FROM sold_records),
l AS (SELECT property_id, MIN(date) f, MAX(date) t, COUNT(DISTINCT date) w, COUNT(DISTINCT listing_id) n
      FROM listing_snaps GROUP BY 1),
p AS (SELECT property_id, MIN(date) f, MAX(date) t, COUNT(DISTINCT date) w FROM pending_snaps GROUP BY 1),
s AS (SELECT property_id, COUNT(*) n, MAX(date) t FROM sold_records GROUP BY 1)
SELECT ids.property_id, l.f AS first_listed, l.t AS last_listed,
       COALESCE(l.w, 0)::BIGINT AS listed_weeks, COALESCE(l.n, 0)::BIGINT AS listings,
       p.f AS first_pending, p.t AS last_pending, COALESCE(p.w, 0)::BIGINT AS pending_weeks,
       COALESCE(s.n, 0)::BIGINT AS sale_rows, s.t AS last_delivery
FROM ids LEFT JOIN l USING (property_id) LEFT JOIN p USING (property_id)
LEFT JOIN s USING (property_id)
WHERE ids.property_id IS NOT NULL
