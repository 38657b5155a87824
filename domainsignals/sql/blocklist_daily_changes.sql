WITH v AS (SELECT translate(domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS domain, CAST(labeled_at AT TIME ZONE 'UTC' AS DATE) AS day, labeled_at, verdict_id, malicious FROM verdicts),
last AS (SELECT domain, day, coalesce(malicious = 1, false) AS listed FROM v
         QUALIFY row_number() OVER (PARTITION BY domain, day ORDER BY labeled_at DESC, verdict_id DESC) = 1),
steps AS (SELECT *, coalesce(lag(listed) OVER (PARTITION BY domain ORDER BY day), false) AS before FROM last)
SELECT day, domain, CASE WHEN listed THEN 'add' ELSE 'remove' END AS change FROM steps WHERE listed <> before
