WITH used AS (
    SELECT DISTINCT translate(domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS domain, CAST(observed_at AS DATE) AS day, value
    FROM dns_records WHERE upper(rtype) IN ('A', 'AAAA') AND value <> ''
)
SELECT d.domain, d.day, count(DISTINCT u.value) AS addresses_30d
FROM (SELECT DISTINCT domain, day FROM used) d JOIN used u ON u.domain = d.domain AND u.day BETWEEN d.day - 29 AND d.day
GROUP BY ALL
