WITH bad AS (SELECT domain, min(labeled_at) AS at FROM verdicts WHERE malicious = 1 GROUP BY domain),
report AS (SELECT feed, line, min(received_at) AS at FROM domain_feed GROUP BY feed, line)
SELECT feed, count(*) AS domains, count(*) FILTER (r.at < b.at) AS early, median((epoch_us(b.at) - epoch_us(r.at)) / 3600000000.0) AS median_lead_hours
FROM report r JOIN bad b ON b.domain = r.line GROUP BY feed
