WITH c AS (SELECT line, count(DISTINCT line_id) AS lines FROM domain_feed WHERE line IS NOT NULL GROUP BY line),
k AS (SELECT line, lines, lower(regexp_replace(regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '\.$', '')) AS canonical FROM c)
SELECT canonical, list_sort(list(line)) AS variants, sum(lines)::BIGINT AS lines FROM k WHERE canonical <> '' GROUP BY canonical HAVING count(*) >= 2
