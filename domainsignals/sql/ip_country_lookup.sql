WITH dns AS (SELECT translate(domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key, upper(rtype) AS rtype, value, ttl,
         CASE WHEN upper(rtype) = 'A' AND regexp_full_match(value, '([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})')
                   AND list_max(list_transform(string_split(value, '.'), lambda x: x::BIGINT)) <= 255
              THEN (string_split(value, '.')[1]::BIGINT * 16777216 + string_split(value, '.')[2]::BIGINT * 65536
                    + string_split(value, '.')[3]::BIGINT * 256 + string_split(value, '.')[4]::BIGINT) END AS ip_num
       FROM dns_records),
ips AS (SELECT value AS ip, ip_num, count(DISTINCT key) AS domains FROM dns WHERE ip_num IS NOT NULL GROUP BY value, ip_num)
SELECT i.ip, i.ip_num, g.country, i.domains FROM ips i LEFT JOIN ip_geo g ON i.ip_num BETWEEN g.lo AND g.hi
