WITH new_domain AS (SELECT DISTINCT line AS domain FROM domain_feed f WHERE line IS NOT NULL AND NOT EXISTS (SELECT 1 FROM domain_status s WHERE s.domain = f.line)), latest AS (SELECT domain, feature, body FROM (SELECT *, row_number() OVER (PARTITION BY domain, feature ORDER BY fetched_at DESC, response_id DESC) AS rn FROM feature_responses) WHERE rn = 1), catalog AS (SELECT * FROM (VALUES (1,'numberips'),(2,'ddns'),(3,'idnhattack'),(4,'favicon'),(5,'strcomparison'),(6,'webshell'),(7,'domainage'),(8,'dnsttl'),(9,'fw'),(10,'numbercountries'),(11,'subdomains'),(12,'hsts'),(13,'iframe'),(14,'sfh'),(15,'formmail'),(16,'msltags'),(17,'phishingbrands'),(18,'tor'),(19,'tldprice'),(20,'entropy'),(21,'vowels'),(22,'consonants'),(23,'length')) AS t(pos, feature)), looked AS (SELECT n.domain, c.pos, c.feature, l.body, l.domain IS NOT NULL AS has_row, CASE WHEN l.domain IS NOT NULL AND coalesce(json_valid(body), false) AND json_type(CASE WHEN coalesce(json_valid(body), false) THEN body ELSE '{}' END) = 'OBJECT' THEN true ELSE false END AS valid FROM new_domain n CROSS JOIN catalog c LEFT JOIN latest l ON l.domain = n.domain AND l.feature = c.feature),
answered AS (SELECT *, CASE WHEN valid THEN json_extract_string(body, '$.result') END AS result, CASE WHEN valid THEN json_extract(body, '$.result') END AS rjson FROM looked)
SELECT domain,
       CASE WHEN max(CASE WHEN feature = 'numberips' THEN TRY_CAST(trunc(TRY_CAST(result AS DOUBLE)) AS INTEGER) END) = 1 THEN 'alive' ELSE 'born' END AS status,
       string_agg(feature, ';' ORDER BY pos) AS feature_keys, string_agg(coalesce(result, ''), ';' ORDER BY pos) AS feature_values
FROM answered GROUP BY domain
