-- Per agent office of pendings or sales: contracts, sale rows, median price, agents.
WITH offices AS (
  SELECT agent_office FROM pending_snaps UNION SELECT agent_office FROM sold_records),
p AS (SELECT agent_office, COUNT(DISTINCT pending_id) AS n FROM pending_snaps GROUP BY 1),
s AS (SELECT agent_office, COUNT(*) AS n, median(sold_price) AS m FROM sold_records GROUP BY 1),
a AS (SELECT agent_office, COUNT(DISTINCT agent_name) AS n FROM (
        SELECT agent_office, agent_name FROM pending_snaps
        UNION ALL SELECT agent_office, agent_name FROM sold_records) GROUP BY 1)
SELECT o.agent_office, COALESCE(p.n, 0)::BIGINT AS pending_listings,
       COALESCE(s.n, 0)::BIGINT AS sale_rows, s.m AS median_sold_price,
       COALESCE(a.n, 0)::BIGINT AS agents
FROM offices o
LEFT JOIN p ON p.agent_office IS NOT DISTINCT FROM o.agent_office
LEFT JOIN s ON s.agent_office IS NOT DISTINCT FROM o.agent_office
LEFT JOIN a ON a.agent_office IS NOT DISTINCT FROM o.agent_office
