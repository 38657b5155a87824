WITH dom AS (SELECT DISTINCT line AS domain FROM domain_feed WHERE line IS NOT NULL),
labs AS (SELECT domain, translate(domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS low, string_split(translate(domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '.') AS labs FROM dom),
lists AS (SELECT DISTINCT kind, translate(entry, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS entry FROM watch_lists),
cand AS (SELECT domain, low, labs, k, array_to_string(list_slice(labs, len(labs) - k + 1, len(labs)), '.') AS cand
         FROM (SELECT domain, low, labs, unnest(range(1, len(labs) + 1)) AS k FROM labs)),
best AS (SELECT c.domain, any_value(c.low) AS low, any_value(c.labs) AS labs,
                max(CASE WHEN EXISTS (SELECT 1 FROM lists l WHERE l.kind = 'suffix' AND l.entry = c.cand) THEN c.k END) AS k,
                bool_or(EXISTS (SELECT 1 FROM lists l WHERE l.kind = 'ddns' AND l.entry = c.cand)) AS ddns
         FROM cand c GROUP BY c.domain),
split AS (SELECT domain, low, labs, k, ddns, CASE WHEN k < len(labs) THEN labs[len(labs) - k] END AS lab FROM best),
reg AS (SELECT domain, low, ddns,
          CASE WHEN lab <> '' THEN array_to_string(list_slice(labs, len(labs) - k + 1, len(labs)), '.') END AS suffix,
          CASE WHEN lab <> '' THEN lab || '.' || array_to_string(list_slice(labs, len(labs) - k + 1, len(labs)), '.') END AS reg_domain,
          CASE WHEN lab <> '' THEN lab END AS label,
          CASE WHEN lab <> '' AND len(labs) - k - 1 > 0 THEN array_to_string(list_slice(labs, 1, len(labs) - k - 1), '.') END AS sub
        FROM split),
dns AS (SELECT translate(domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key, upper(rtype) AS rtype, value, ttl,
         CASE WHEN upper(rtype) = 'A' AND regexp_full_match(value, '([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})')
                   AND list_max(list_transform(string_split(value, '.'), lambda x: x::BIGINT)) <= 255
              THEN (string_split(value, '.')[1]::BIGINT * 16777216 + string_split(value, '.')[2]::BIGINT * 65536
                    + string_split(value, '.')[3]::BIGINT * 256 + string_split(value, '.')[4]::BIGINT) END AS ip_num
       FROM dns_records),
v AS (SELECT r.domain,
   coalesce((SELECT count(DISTINCT value) FROM dns d WHERE d.key = r.low AND d.rtype IN ('A', 'AAAA') AND d.value <> ''), 0) AS ips,
   coalesce((SELECT count(DISTINCT g.country) FROM dns d JOIN ip_geo g ON d.ip_num BETWEEN g.lo AND g.hi WHERE d.key = r.low), 0) AS countries,
   (SELECT min(ttl) FROM dns d WHERE d.key = r.low) AS min_ttl FROM reg r)
SELECT domain, ips, countries, min_ttl FROM v WHERE ips >= 5 AND countries >= 3 AND min_ttl IS NOT NULL AND min_ttl <= 300
