-- Listing rows without a usable parcel number per date and metro.
SELECT l.date, COALESCE(z.metro, 'UNKNOWN') AS metro, COUNT(*)::BIGINT AS missing_parcel_count
FROM listing_snaps l LEFT JOIN zip_metros z ON z.zipcode = l.zip
WHERE l.parcel_number IS NULL OR regexp_full_match(l.parcel_number, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]*')
GROUP BY 1, 2
