WITH new_domain AS (SELECT DISTINCT line AS domain FROM domain_feed f WHERE line IS NOT NULL AND NOT EXISTS (SELECT 1 FROM domain_status s WHERE s.domain = f.line)), firsts AS (SELECT line AS domain, line_id, received_at, seen_at, feed FROM (SELECT *, row_number() OVER (PARTITION BY line ORDER BY line_id) AS rn FROM domain_feed WHERE line IS NOT NULL) WHERE rn = 1)
SELECT f.domain, f.line_id AS first_line_id, f.received_at AS first_received_at, f.feed AS first_feed FROM firsts f JOIN new_domain n USING (domain)
