WITH u AS (SELECT DISTINCT ON (line_id) * FROM domain_feed),
new_domain AS (SELECT DISTINCT line AS domain FROM domain_feed f WHERE line IS NOT NULL AND NOT EXISTS (SELECT 1 FROM domain_status s WHERE s.domain = f.line)), firsts AS (SELECT line AS domain, line_id, received_at, seen_at, feed FROM (SELECT *, row_number() OVER (PARTITION BY line ORDER BY line_id) AS rn FROM domain_feed WHERE line IS NOT NULL) WHERE rn = 1),
d AS (SELECT (DATE '1970-01-01' + CAST(epoch_us(received_at) // 86400000000 AS INTEGER)) AS day, count(*) AS lines, count(DISTINCT line) AS domains,
             count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(seen_at) > 3600000000) AS late FROM u GROUP BY 1),
n AS (SELECT (DATE '1970-01-01' + CAST(epoch_us(received_at) // 86400000000 AS INTEGER)) AS day, count(*) AS new_first FROM firsts WHERE domain IN (SELECT domain FROM new_domain) GROUP BY 1)
SELECT d.day, d.lines, d.domains, coalesce(n.new_first, 0) AS new_first, d.late FROM d LEFT JOIN n USING (day)
