WITH new_domain AS (SELECT DISTINCT line AS domain FROM domain_feed f WHERE line IS NOT NULL AND NOT EXISTS (SELECT 1 FROM domain_status s WHERE s.domain = f.line)), latest AS (SELECT domain, feature, body FROM (SELECT *, row_number() OVER (PARTITION BY domain, feature ORDER BY fetched_at DESC, response_id DESC) AS rn FROM feature_responses) WHERE rn = 1)
SELECT n.domain, 'numberips' AS feature, CASE WHEN l.domain IS NOT NULL AND coalesce(json_valid(body), false) AND json_type(CASE WHEN coalesce(json_valid(body), false) THEN body ELSE '{}' END) = 'OBJECT' THEN l.body ELSE '{}' END AS body
FROM new_domain n LEFT JOIN latest l ON l.domain = n.domain AND l.feature = 'numberips'
