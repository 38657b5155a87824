WITH firsts AS (
    SELECT line AS domain, min(CAST(received_at AS DATE)) AS day FROM domain_feed WHERE line IS NOT NULL GROUP BY line
),
answers AS (
    SELECT domain, max({'t': fetched_at, 'id': response_id, 'body': body}).body AS body FROM feature_responses WHERE feature = 'numberips' GROUP BY domain
),
alive AS (
    SELECT domain FROM answers
    WHERE trunc(TRY_CAST(CASE WHEN json_valid(body) THEN json_extract_string(body, '$.result') END AS DOUBLE)) = 1
),
runs AS (
    SELECT d.day, count(f.domain) AS new_domains, count(a.domain) AS alive_domains
    FROM (SELECT DISTINCT CAST(received_at AS DATE) AS day FROM domain_feed) d
    LEFT JOIN firsts f ON f.day = d.day
    LEFT JOIN alive a ON a.domain = f.domain
    GROUP BY d.day
)
SELECT day, new_domains, alive_domains, CAST(sum(new_domains) OVER (ORDER BY day) AS BIGINT) AS known_domains FROM runs
