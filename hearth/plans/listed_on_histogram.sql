-- Sales per raw listing date text.
SELECT listed_on, COUNT(*)::BIGINT AS count FROM sold_records
WHERE listed_on IS NOT NULL AND listed_on <> '' GROUP BY 1
