-- Per delivery date, sales with a listing date and with a pending date.
SELECT date, COUNT(listed_on)::BIGINT AS listed_on_count,
       COUNT(pending_on)::BIGINT AS pending_on_count
FROM sold_records GROUP BY 1
