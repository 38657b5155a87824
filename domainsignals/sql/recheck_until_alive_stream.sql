WITH new AS (
    SELECT line AS domain, min(received_at) AS first
    FROM domain_feed
    WHERE line IS NOT NULL AND line NOT IN (SELECT domain FROM domain_status)
    GROUP BY line
),
due AS (
    SELECT domain, first, k AS lookup, [0, 1, 3, 7, 15][k] AS days, first + to_hours(24 * [0, 1, 3, 7, 15][k]) AS due_at
    FROM new, range(1, 6) AS r(k)
),
made AS (
    SELECT d.domain, d.lookup, max(r) AS answer
    FROM due d
    LEFT JOIN (SELECT domain, {'t': fetched_at, 'id': response_id, 'body': body} AS r FROM feature_responses WHERE feature = 'numberips') a
        ON a.domain = d.domain AND a.r.t <= d.due_at
    WHERE d.due_at <= (SELECT max(received_at) FROM domain_feed)
    GROUP BY ALL
),
judged AS (
    SELECT domain, lookup,
        coalesce(trunc(TRY_CAST(CASE WHEN json_valid(answer.body) THEN json_extract_string(answer.body, '$.result') END AS DOUBLE)) = 1, false) AS alive
    FROM made
),
state AS (
    SELECT domain, bool_or(alive) AS alive, coalesce(min(lookup) FILTER (alive), max(lookup)) AS lookups FROM judged GROUP BY domain
)
SELECT s.domain, CASE WHEN s.alive THEN 'alive' ELSE 'born' END AS status, s.lookups::INT AS lookups,
    CASE WHEN NOT s.alive AND s.lookups < 5 THEN d.due_at END AS next_lookup_at
FROM state s LEFT JOIN due d ON d.domain = s.domain AND d.lookup = s.lookups + 1
