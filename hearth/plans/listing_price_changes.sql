-- Week-over-week asking price changes of the same listing id.
SELECT c.date, c.listing_id, c.property_id, p.price AS previous_price, c.price,
       CASE WHEN p.price = 0 THEN NULL ELSE (c.price - p.price) / p.price * 100 END AS change_pct
FROM listing_snaps c JOIN listing_snaps p
  ON p.listing_id = c.listing_id AND p.date = c.date - 7
WHERE c.price IS NOT NULL AND p.price IS NOT NULL AND c.price <> p.price
