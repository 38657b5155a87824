WITH born AS (SELECT domain, max(written_at) AS last FROM domain_status GROUP BY domain HAVING coalesce(bool_or(status = 'alive'), false) = false),
answer AS (SELECT b.domain, r.body, r.fetched_at FROM born b JOIN feature_responses r ON r.domain = b.domain AND r.feature = 'numberips' AND r.fetched_at > b.last
           QUALIFY row_number() OVER (PARTITION BY b.domain ORDER BY r.fetched_at DESC, r.response_id DESC) = 1),
alive AS (SELECT domain FROM answer WHERE coalesce(json_valid(body), false) AND json_type(CASE WHEN coalesce(json_valid(body), false) THEN body ELSE '{}' END) = 'OBJECT' AND TRY_CAST(trunc(TRY_CAST(json_extract_string(CASE WHEN coalesce(json_valid(body), false) AND json_type(CASE WHEN coalesce(json_valid(body), false) THEN body ELSE '{}' END) = 'OBJECT' THEN body ELSE '{}' END, '$.result') AS DOUBLE)) AS INTEGER) = 1)
SELECT b.domain, CASE WHEN b.domain IN (SELECT domain FROM alive) THEN 'alive' ELSE 'born' END AS status, a.fetched_at AS checked_at
FROM born b LEFT JOIN answer a ON a.domain = b.domain
