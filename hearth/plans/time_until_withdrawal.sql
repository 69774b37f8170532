-- Kaplan-Meier curve per state: listings at risk, withdrawn, and the share not withdrawn.
WITH per AS (
  SELECT listing_id, arg_max(property_id, date) FILTER (WHERE property_id IS NOT NULL) AS property_id,
         min(date) AS first_date, max(date) AS last_date FROM listing_snaps GROUP BY 1),
lives AS (
  SELECT s.state, datediff('day', first_date, last_date) // 7 AS n,
         last_date <> (SELECT max(date) FROM listing_snaps) AND per.property_id IS NOT NULL
         AND NOT EXISTS (SELECT 1 FROM pending_snaps p WHERE p.property_id = per.property_id
                         AND p.date BETWEEN first_date AND last_date + 7)
         AND NOT EXISTS (SELECT 1 FROM listing_snaps l WHERE l.property_id = per.property_id
                         AND l.date = last_date + 7) AS gone
  FROM per JOIN listing_snaps s ON s.listing_id = per.listing_id AND s.date = first_date
  WHERE first_date > (SELECT min(date) FROM listing_snaps)),
weekly AS (
  SELECT state, unnest(generate_series(1, n + gone::INT)) AS week, n, gone FROM lives),
counts AS (
  SELECT state, week, count(*) AS at_risk, count(*) FILTER (gone AND week = n + 1) AS withdrawn
  FROM weekly GROUP BY state, week)
SELECT state, week::INT AS week, at_risk, withdrawn,
       product(1 - withdrawn / at_risk) OVER (PARTITION BY state ORDER BY week) AS not_withdrawn_share
FROM counts
