-- Sales in metros whose name contains 'ford', with the unbounded ratio.
SELECT s.*, z.metro,
       1 + (s.sold_price - s.list_price_final) / NULLIF(s.list_price_final, 0)
         AS sale_to_list_price_ratio
FROM sold_records s JOIN zip_metros z ON z.zipcode = s.zip
WHERE lower(z.metro) LIKE '%ford%'
