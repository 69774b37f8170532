-- Per delivery date: rows, distinct rows ignoring load_date, repeats, load dates.
WITH a AS (SELECT date, COUNT(*) AS n, COUNT(DISTINCT load_date) AS l FROM sold_records GROUP BY 1),
d AS (SELECT date, COUNT(*) AS n FROM (SELECT DISTINCT * EXCLUDE (load_date) FROM sold_records)
      GROUP BY 1)
SELECT a.date, a.n::BIGINT AS rows, d.n::BIGINT AS distinct_rows,
       (a.n - d.n)::BIGINT AS repeated_rows, a.l::BIGINT AS load_dates
FROM a JOIN d ON a.date = d.date
