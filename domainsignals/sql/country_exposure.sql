WITH dns AS (SELECT translate(domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key, upper(rtype) AS rtype, value, ttl,
         CASE WHEN upper(rtype) = 'A' AND regexp_full_match(value, '([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})')
                   AND list_max(list_transform(string_split(value, '.'), lambda x: x::BIGINT)) <= 255
              THEN (string_split(value, '.')[1]::BIGINT * 16777216 + string_split(value, '.')[2]::BIGINT * 65536
                    + string_split(value, '.')[3]::BIGINT * 256 + string_split(value, '.')[4]::BIGINT) END AS ip_num
       FROM dns_records),
new_domain AS (SELECT DISTINCT line AS domain FROM domain_feed f WHERE line IS NOT NULL AND NOT EXISTS (SELECT 1 FROM domain_status s WHERE s.domain = f.line)),
x AS (SELECT n.domain, d.value AS ip, g.country FROM new_domain n JOIN dns d ON d.key = translate(n.domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AND d.ip_num IS NOT NULL
      LEFT JOIN ip_geo g ON d.ip_num BETWEEN g.lo AND g.hi)
SELECT country, count(DISTINCT domain) AS new_domains, count(DISTINCT ip) AS addresses FROM x GROUP BY country
