WITH new_domain AS (SELECT DISTINCT line AS domain FROM domain_feed f WHERE line IS NOT NULL AND NOT EXISTS (SELECT 1 FROM domain_status s WHERE s.domain = f.line)), latest AS (SELECT domain, feature, body FROM (SELECT *, row_number() OVER (PARTITION BY domain, feature ORDER BY fetched_at DESC, response_id DESC) AS rn FROM feature_responses) WHERE rn = 1), alive AS (SELECT l.domain FROM latest l JOIN new_domain n ON n.domain = l.domain WHERE l.feature = 'numberips' AND coalesce(json_valid(body), false) AND json_type(CASE WHEN coalesce(json_valid(body), false) THEN body ELSE '{}' END) = 'OBJECT' AND TRY_CAST(trunc(TRY_CAST(json_extract_string(CASE WHEN coalesce(json_valid(body), false) AND json_type(CASE WHEN coalesce(json_valid(body), false) THEN body ELSE '{}' END) = 'OBJECT' THEN body ELSE '{}' END, '$.result') AS DOUBLE)) AS INTEGER) = 1),
cur AS (SELECT domain, bool_or(coalesce(status = 'alive', false)) AS a FROM domain_status GROUP BY domain),
allx AS (SELECT domain, a, false AS is_new FROM cur UNION ALL SELECT domain, domain IN (SELECT domain FROM alive) AS a, true AS is_new FROM new_domain)
SELECT domain, CASE WHEN a THEN 'alive' ELSE 'born' END AS status, is_new FROM allx
