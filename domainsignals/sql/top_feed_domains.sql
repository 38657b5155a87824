WITH c AS (SELECT line AS domain, count(DISTINCT line_id) AS lines FROM domain_feed WHERE line IS NOT NULL GROUP BY line),
t AS (SELECT count(DISTINCT line_id) AS total FROM domain_feed)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, domain) AS INTEGER) AS rank, domain, lines, lines / total AS share
FROM c, t ORDER BY lines DESC, domain LIMIT 100
