WITH l AS (SELECT domain, url, http_status FROM (SELECT *, row_number() OVER (PARTITION BY domain ORDER BY hop DESC, hop_id DESC) AS rn FROM web_crawl) WHERE rn = 1)
SELECT w.domain, list(w.url ORDER BY w.hop, w.hop_id) AS chain, count(*) AS hops,
       count(*) FILTER (WHERE w.http_status BETWEEN 300 AND 399) AS redirects, any_value(l.url) AS final_url, any_value(l.http_status) AS final_status
FROM web_crawl w JOIN l USING (domain) GROUP BY w.domain
