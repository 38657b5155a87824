WITH known AS (SELECT DISTINCT translate(domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS low FROM domain_status),
pair AS (SELECT low[i] AS a, low[i + 1] AS b, count(*) AS n FROM (SELECT low, unnest(range(1, length(low))) AS i FROM known) GROUP BY ALL),
first AS (SELECT a, sum(n) AS total FROM pair GROUP BY a),
size AS (SELECT count(DISTINCT low[i]) + 1 AS v FROM (SELECT low, unnest(range(1, length(low) + 1)) AS i FROM known)),
new_domain AS (SELECT DISTINCT line AS domain FROM domain_feed f WHERE line IS NOT NULL AND NOT EXISTS (SELECT 1 FROM domain_status s WHERE s.domain = f.line)),
new_pair AS (SELECT domain, low[i] AS a, low[i + 1] AS b FROM (SELECT domain, translate(domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS low, unnest(range(1, length(domain))) AS i FROM new_domain))
SELECT n.domain, avg(-log2((coalesce(p.n, 0) + 1) / (coalesce(f.total, 0) + (SELECT v FROM size)))) FILTER (q.a IS NOT NULL) AS score
FROM new_domain n LEFT JOIN new_pair q ON q.domain = n.domain LEFT JOIN pair p ON p.a = q.a AND p.b = q.b LEFT JOIN first f ON f.a = q.a
GROUP BY n.domain
