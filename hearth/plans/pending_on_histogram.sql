-- Sales per raw pending date text.
SELECT pending_on, COUNT(*)::BIGINT AS count FROM sold_records
WHERE pending_on IS NOT NULL AND pending_on <> '' GROUP BY 1
