-- The five pending rows smallest in date and contract id.
SELECT * FROM pending_snaps ORDER BY date, pending_id LIMIT 5
