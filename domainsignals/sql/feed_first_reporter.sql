WITH new_domain AS (SELECT DISTINCT line AS domain FROM domain_feed f WHERE line IS NOT NULL AND NOT EXISTS (SELECT 1 FROM domain_status s WHERE s.domain = f.line)), firsts AS (SELECT line AS domain, line_id, received_at, seen_at, feed FROM (SELECT *, row_number() OVER (PARTITION BY line ORDER BY line_id) AS rn FROM domain_feed WHERE line IS NOT NULL) WHERE rn = 1),
nf AS (SELECT * FROM firsts WHERE domain IN (SELECT domain FROM new_domain)),
r AS (SELECT feed, count(DISTINCT line) AS reported, count(DISTINCT line_id) AS lines FROM domain_feed WHERE line IN (SELECT domain FROM new_domain) GROUP BY feed),
f AS (SELECT feed, count(*) AS first_reports FROM nf GROUP BY feed)
SELECT f.feed, f.first_reports, r.reported, r.lines
FROM r JOIN f ON r.feed IS NOT DISTINCT FROM f.feed
