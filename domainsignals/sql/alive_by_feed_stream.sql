WITH alive AS (WITH new_domain AS (SELECT DISTINCT line AS domain FROM domain_feed f WHERE line IS NOT NULL AND NOT EXISTS (SELECT 1 FROM domain_status s WHERE s.domain = f.line)), latest AS (SELECT domain, feature, body FROM (SELECT *, row_number() OVER (PARTITION BY domain, feature ORDER BY fetched_at DESC, response_id DESC) AS rn FROM feature_responses) WHERE rn = 1) SELECT n.domain FROM new_domain n JOIN latest l ON l.domain = n.domain AND l.feature = 'numberips' WHERE coalesce(json_valid(body), false) AND json_type(CASE WHEN coalesce(json_valid(body), false) THEN body ELSE '{}' END) = 'OBJECT' AND TRY_CAST(trunc(TRY_CAST(json_extract_string(CASE WHEN coalesce(json_valid(body), false) AND json_type(CASE WHEN coalesce(json_valid(body), false) THEN body ELSE '{}' END) = 'OBJECT' THEN body ELSE '{}' END, '$.result') AS DOUBLE)) AS INTEGER) = 1),
occurrence AS (SELECT line, feed, seen_at FROM domain_feed QUALIFY row_number() OVER (PARTITION BY line ORDER BY line_id) = 1)
SELECT CAST(seen_at AT TIME ZONE 'UTC' AS DATE) AS day, feed, count(*) AS alive_domains
FROM occurrence WHERE seen_at IS NOT NULL AND line IN (SELECT domain FROM alive) GROUP BY ALL
