WITH new_domain AS (SELECT DISTINCT line AS domain FROM domain_feed f WHERE line IS NOT NULL AND NOT EXISTS (SELECT 1 FROM domain_status s WHERE s.domain = f.line)),
f_numberips AS (WITH dom AS (SELECT DISTINCT line AS domain FROM domain_feed WHERE line IS NOT NULL),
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
       FROM dns_records)
SELECT r.domain, coalesce((SELECT count(DISTINCT value) FROM dns d WHERE d.key = r.low AND d.rtype IN ('A', 'AAAA') AND d.value <> ''), 0) AS value FROM labs r),
f_ddns AS (WITH dom AS (SELECT DISTINCT line AS domain FROM domain_feed WHERE line IS NOT NULL),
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
        FROM split)
SELECT domain, CASE WHEN ddns THEN 1 ELSE 0 END AS value FROM reg),
f_idnhattack AS (WITH dom AS (SELECT DISTINCT line AS domain FROM domain_feed WHERE line IS NOT NULL),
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
        FROM split)
SELECT domain, CASE WHEN len(list_filter(string_split(low, '.'), lambda x: starts_with(x, 'xn--'))) > 0 OR regexp_matches(domain, '[^\x00-\x7F]') THEN 1 ELSE 0 END AS value FROM labs),
f_favicon AS (WITH dom AS (SELECT DISTINCT line AS domain FROM domain_feed WHERE line IS NOT NULL),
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
crawl AS (SELECT *, translate(domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM web_crawl),
land AS (SELECT key, html, sts_header FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY hop DESC, hop_id DESC) AS rn FROM crawl) WHERE rn = 1),
hops AS (SELECT key, count(*) FILTER (WHERE http_status BETWEEN 300 AND 399) AS fw FROM crawl GROUP BY key),
page AS (SELECT r.domain, r.reg_domain, l.html, l.sts_header, l.key IS NOT NULL AS crawled,
                CASE WHEN l.html IS NOT NULL THEN regexp_replace(lower(l.html), '(?s)<!--.*?-->', '', 'g') END AS text
         FROM reg r LEFT JOIN land l ON l.key = r.low)
SELECT domain, CASE WHEN text IS NULL THEN NULL WHEN len(list_filter(regexp_extract_all(text, '<link(?:[\s/][^>]*)?>'), lambda x: coalesce(contains(concat(regexp_extract(x, '\srel\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 1), regexp_extract(x, '\srel\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 2), regexp_extract(x, '\srel\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 3)), 'icon') AND regexp_matches(x, '\srel\s*='), false) AND regexp_matches(x, '\shref\s*=') AND (CASE WHEN NOT regexp_matches(concat(regexp_extract(x, '\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 1), regexp_extract(x, '\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 2), regexp_extract(x, '\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 3)), '^(?:https?:)?//') THEN false WHEN reg_domain IS NULL THEN true ELSE NOT (regexp_extract(concat(regexp_extract(x, '\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 1), regexp_extract(x, '\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 2), regexp_extract(x, '\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 3)), '^(?:https?:)?//([^/:?#]*)', 1) = reg_domain OR ends_with(regexp_extract(concat(regexp_extract(x, '\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 1), regexp_extract(x, '\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 2), regexp_extract(x, '\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 3)), '^(?:https?:)?//([^/:?#]*)', 1), '.' || reg_domain)) END))) > 0 THEN 1 ELSE 0 END AS value FROM page),
f_strcomparison AS (WITH dom AS (SELECT DISTINCT line AS domain FROM domain_feed WHERE line IS NOT NULL),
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
br AS (SELECT DISTINCT translate(brand, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS brand FROM brands), off AS (SELECT DISTINCT translate(brand, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS brand, translate(official_domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS official FROM brands)
SELECT r.domain, CASE WHEN r.label IS NOT NULL THEN (SELECT min(levenshtein(regexp_replace(r.label, '[^\x00-\x7F]', '#', 'g'), b.brand)) FROM br b)::INT END AS value FROM reg r),
f_webshell AS (WITH dom AS (SELECT DISTINCT line AS domain FROM domain_feed WHERE line IS NOT NULL),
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
crawl AS (SELECT *, translate(domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM web_crawl),
land AS (SELECT key, html, sts_header FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY hop DESC, hop_id DESC) AS rn FROM crawl) WHERE rn = 1),
hops AS (SELECT key, count(*) FILTER (WHERE http_status BETWEEN 300 AND 399) AS fw FROM crawl GROUP BY key),
page AS (SELECT r.domain, r.reg_domain, l.html, l.sts_header, l.key IS NOT NULL AS crawled,
                CASE WHEN l.html IS NOT NULL THEN regexp_replace(lower(l.html), '(?s)<!--.*?-->', '', 'g') END AS text
         FROM reg r LEFT JOIN land l ON l.key = r.low)
SELECT domain, CASE WHEN text IS NULL THEN NULL WHEN EXISTS (SELECT 1 FROM lists w WHERE w.kind = 'shell' AND contains(text, w.entry)) THEN 1 ELSE 0 END AS value FROM page),
f_domainage AS (WITH dom AS (SELECT DISTINCT line AS domain FROM domain_feed WHERE line IS NOT NULL),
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
created AS (SELECT key, created FROM (SELECT translate(reg_domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key, created, row_number() OVER (PARTITION BY translate(reg_domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') ORDER BY snapshot_at DESC, reg_id DESC) AS rn FROM registrations WHERE created IS NOT NULL) WHERE rn = 1)
SELECT r.domain, (DATE '2026-04-01' - c.created)::INT AS value FROM reg r LEFT JOIN created c ON c.key = r.reg_domain),
f_dnsttl AS (WITH dom AS (SELECT DISTINCT line AS domain FROM domain_feed WHERE line IS NOT NULL),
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
       FROM dns_records)
SELECT r.domain, (SELECT min(ttl) FROM dns d WHERE d.key = r.low) AS value FROM labs r),
f_fw AS (WITH dom AS (SELECT DISTINCT line AS domain FROM domain_feed WHERE line IS NOT NULL),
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
crawl AS (SELECT *, translate(domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM web_crawl),
land AS (SELECT key, html, sts_header FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY hop DESC, hop_id DESC) AS rn FROM crawl) WHERE rn = 1),
hops AS (SELECT key, count(*) FILTER (WHERE http_status BETWEEN 300 AND 399) AS fw FROM crawl GROUP BY key),
page AS (SELECT r.domain, r.reg_domain, l.html, l.sts_header, l.key IS NOT NULL AS crawled,
                CASE WHEN l.html IS NOT NULL THEN regexp_replace(lower(l.html), '(?s)<!--.*?-->', '', 'g') END AS text
         FROM reg r LEFT JOIN land l ON l.key = r.low)
SELECT r.domain, h.fw AS value FROM labs r LEFT JOIN hops h ON h.key = r.low),
f_numbercountries AS (WITH dom AS (SELECT DISTINCT line AS domain FROM domain_feed WHERE line IS NOT NULL),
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
       FROM dns_records)
SELECT r.domain, coalesce((SELECT count(DISTINCT g.country) FROM dns d JOIN ip_geo g ON d.ip_num BETWEEN g.lo AND g.hi WHERE d.key = r.low), 0) AS value FROM labs r),
f_subdomains AS (WITH dom AS (SELECT DISTINCT line AS domain FROM domain_feed WHERE line IS NOT NULL),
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
        FROM split)
SELECT domain, CASE WHEN reg_domain IS NOT NULL THEN (len(string_split(low, '.')) - len(string_split(reg_domain, '.')))::INT END AS value FROM reg),
f_hsts AS (WITH dom AS (SELECT DISTINCT line AS domain FROM domain_feed WHERE line IS NOT NULL),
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
crawl AS (SELECT *, translate(domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM web_crawl),
land AS (SELECT key, html, sts_header FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY hop DESC, hop_id DESC) AS rn FROM crawl) WHERE rn = 1),
hops AS (SELECT key, count(*) FILTER (WHERE http_status BETWEEN 300 AND 399) AS fw FROM crawl GROUP BY key),
page AS (SELECT r.domain, r.reg_domain, l.html, l.sts_header, l.key IS NOT NULL AS crawled,
                CASE WHEN l.html IS NOT NULL THEN regexp_replace(lower(l.html), '(?s)<!--.*?-->', '', 'g') END AS text
         FROM reg r LEFT JOIN land l ON l.key = r.low)
SELECT domain, CASE WHEN NOT crawled THEN NULL WHEN sts_header IS NOT NULL AND len(list_filter(string_split(lower(sts_header), ';'), lambda d: regexp_full_match(d, '\s*max-age\s*=\s*0*[1-9][0-9]*\s*'))) > 0 THEN 1 ELSE 0 END AS value FROM page),
f_iframe AS (WITH dom AS (SELECT DISTINCT line AS domain FROM domain_feed WHERE line IS NOT NULL),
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
crawl AS (SELECT *, translate(domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM web_crawl),
land AS (SELECT key, html, sts_header FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY hop DESC, hop_id DESC) AS rn FROM crawl) WHERE rn = 1),
hops AS (SELECT key, count(*) FILTER (WHERE http_status BETWEEN 300 AND 399) AS fw FROM crawl GROUP BY key),
page AS (SELECT r.domain, r.reg_domain, l.html, l.sts_header, l.key IS NOT NULL AS crawled,
                CASE WHEN l.html IS NOT NULL THEN regexp_replace(lower(l.html), '(?s)<!--.*?-->', '', 'g') END AS text
         FROM reg r LEFT JOIN land l ON l.key = r.low)
SELECT domain, CASE WHEN text IS NULL THEN NULL WHEN regexp_matches(text, '<iframe[\s>/]') THEN 1 ELSE 0 END AS value FROM page),
f_sfh AS (WITH dom AS (SELECT DISTINCT line AS domain FROM domain_feed WHERE line IS NOT NULL),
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
crawl AS (SELECT *, translate(domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM web_crawl),
land AS (SELECT key, html, sts_header FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY hop DESC, hop_id DESC) AS rn FROM crawl) WHERE rn = 1),
hops AS (SELECT key, count(*) FILTER (WHERE http_status BETWEEN 300 AND 399) AS fw FROM crawl GROUP BY key),
page AS (SELECT r.domain, r.reg_domain, l.html, l.sts_header, l.key IS NOT NULL AS crawled,
                CASE WHEN l.html IS NOT NULL THEN regexp_replace(lower(l.html), '(?s)<!--.*?-->', '', 'g') END AS text
         FROM reg r LEFT JOIN land l ON l.key = r.low)
SELECT domain, CASE WHEN text IS NULL THEN NULL WHEN len(list_filter(regexp_extract_all(text, '<form(?:[\s/][^>]*)?>'), lambda x: regexp_matches(x, '\saction\s*=') AND (regexp_full_match(concat(regexp_extract(x, '\saction\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 1), regexp_extract(x, '\saction\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 2), regexp_extract(x, '\saction\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 3)), '\s*') OR concat(regexp_extract(x, '\saction\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 1), regexp_extract(x, '\saction\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 2), regexp_extract(x, '\saction\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 3)) = 'about:blank' OR (CASE WHEN NOT regexp_matches(concat(regexp_extract(x, '\saction\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 1), regexp_extract(x, '\saction\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 2), regexp_extract(x, '\saction\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 3)), '^(?:https?:)?//') THEN false WHEN reg_domain IS NULL THEN true ELSE NOT (regexp_extract(concat(regexp_extract(x, '\saction\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 1), regexp_extract(x, '\saction\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 2), regexp_extract(x, '\saction\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 3)), '^(?:https?:)?//([^/:?#]*)', 1) = reg_domain OR ends_with(regexp_extract(concat(regexp_extract(x, '\saction\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 1), regexp_extract(x, '\saction\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 2), regexp_extract(x, '\saction\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 3)), '^(?:https?:)?//([^/:?#]*)', 1), '.' || reg_domain)) END)))) > 0 THEN 1 ELSE 0 END AS value FROM page),
f_formmail AS (WITH dom AS (SELECT DISTINCT line AS domain FROM domain_feed WHERE line IS NOT NULL),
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
crawl AS (SELECT *, translate(domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM web_crawl),
land AS (SELECT key, html, sts_header FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY hop DESC, hop_id DESC) AS rn FROM crawl) WHERE rn = 1),
hops AS (SELECT key, count(*) FILTER (WHERE http_status BETWEEN 300 AND 399) AS fw FROM crawl GROUP BY key),
page AS (SELECT r.domain, r.reg_domain, l.html, l.sts_header, l.key IS NOT NULL AS crawled,
                CASE WHEN l.html IS NOT NULL THEN regexp_replace(lower(l.html), '(?s)<!--.*?-->', '', 'g') END AS text
         FROM reg r LEFT JOIN land l ON l.key = r.low)
SELECT domain, CASE WHEN text IS NULL THEN NULL WHEN len(list_filter(regexp_extract_all(text, '<form(?:[\s/][^>]*)?>'), lambda x: regexp_matches(x, '\saction\s*=') AND regexp_matches(concat(regexp_extract(x, '\saction\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 1), regexp_extract(x, '\saction\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 2), regexp_extract(x, '\saction\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 3)), '^\s*mailto:'))) > 0 THEN 1 ELSE 0 END AS value FROM page),
f_msltags AS (WITH dom AS (SELECT DISTINCT line AS domain FROM domain_feed WHERE line IS NOT NULL),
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
crawl AS (SELECT *, translate(domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM web_crawl),
land AS (SELECT key, html, sts_header FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY hop DESC, hop_id DESC) AS rn FROM crawl) WHERE rn = 1),
hops AS (SELECT key, count(*) FILTER (WHERE http_status BETWEEN 300 AND 399) AS fw FROM crawl GROUP BY key),
page AS (SELECT r.domain, r.reg_domain, l.html, l.sts_header, l.key IS NOT NULL AS crawled,
                CASE WHEN l.html IS NOT NULL THEN regexp_replace(lower(l.html), '(?s)<!--.*?-->', '', 'g') END AS text
         FROM reg r LEFT JOIN land l ON l.key = r.low)
SELECT domain, CASE WHEN text IS NULL THEN NULL WHEN len(list_concat(list_concat(list_transform(list_filter(regexp_extract_all(text, '<meta(?:[\s/][^>]*)?>'), lambda x: regexp_matches(x, '\scontent\s*=')), lambda x: concat(regexp_extract(x, '\scontent\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 1), regexp_extract(x, '\scontent\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 2), regexp_extract(x, '\scontent\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 3))), list_transform(list_filter(regexp_extract_all(text, '<script(?:[\s/][^>]*)?>'), lambda x: regexp_matches(x, '\ssrc\s*=')), lambda x: concat(regexp_extract(x, '\ssrc\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 1), regexp_extract(x, '\ssrc\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 2), regexp_extract(x, '\ssrc\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 3)))), list_transform(list_filter(regexp_extract_all(text, '<link(?:[\s/][^>]*)?>'), lambda x: regexp_matches(x, '\shref\s*=')), lambda x: concat(regexp_extract(x, '\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 1), regexp_extract(x, '\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 2), regexp_extract(x, '\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 3))))) = 0 THEN 0.0 ELSE len(list_filter(list_concat(list_concat(list_transform(list_filter(regexp_extract_all(text, '<meta(?:[\s/][^>]*)?>'), lambda x: regexp_matches(x, '\scontent\s*=')), lambda x: concat(regexp_extract(x, '\scontent\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 1), regexp_extract(x, '\scontent\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 2), regexp_extract(x, '\scontent\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 3))), list_transform(list_filter(regexp_extract_all(text, '<script(?:[\s/][^>]*)?>'), lambda x: regexp_matches(x, '\ssrc\s*=')), lambda x: concat(regexp_extract(x, '\ssrc\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 1), regexp_extract(x, '\ssrc\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 2), regexp_extract(x, '\ssrc\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 3)))), list_transform(list_filter(regexp_extract_all(text, '<link(?:[\s/][^>]*)?>'), lambda x: regexp_matches(x, '\shref\s*=')), lambda x: concat(regexp_extract(x, '\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 1), regexp_extract(x, '\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 2), regexp_extract(x, '\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 3)))), lambda u: (CASE WHEN NOT regexp_matches(u, '^(?:https?:)?//') THEN false WHEN reg_domain IS NULL THEN true ELSE NOT (regexp_extract(u, '^(?:https?:)?//([^/:?#]*)', 1) = reg_domain OR ends_with(regexp_extract(u, '^(?:https?:)?//([^/:?#]*)', 1), '.' || reg_domain)) END))) / len(list_concat(list_concat(list_transform(list_filter(regexp_extract_all(text, '<meta(?:[\s/][^>]*)?>'), lambda x: regexp_matches(x, '\scontent\s*=')), lambda x: concat(regexp_extract(x, '\scontent\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 1), regexp_extract(x, '\scontent\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 2), regexp_extract(x, '\scontent\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 3))), list_transform(list_filter(regexp_extract_all(text, '<script(?:[\s/][^>]*)?>'), lambda x: regexp_matches(x, '\ssrc\s*=')), lambda x: concat(regexp_extract(x, '\ssrc\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 1), regexp_extract(x, '\ssrc\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 2), regexp_extract(x, '\ssrc\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 3)))), list_transform(list_filter(regexp_extract_all(text, '<link(?:[\s/][^>]*)?>'), lambda x: regexp_matches(x, '\shref\s*=')), lambda x: concat(regexp_extract(x, '\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 1), regexp_extract(x, '\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 2), regexp_extract(x, '\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 3))))) END AS value FROM page),
f_phishingbrands AS (WITH dom AS (SELECT DISTINCT line AS domain FROM domain_feed WHERE line IS NOT NULL),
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
br AS (SELECT translate(brand, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS brand, translate(official_domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS official FROM brands)
SELECT r.domain, CASE WHEN EXISTS (SELECT 1 FROM br b WHERE contains(r.low, b.brand) AND NOT EXISTS (SELECT 1 FROM br o WHERE o.brand = b.brand AND o.official = r.reg_domain)) THEN 1 ELSE 0 END AS value FROM reg r),
f_tor AS (WITH dom AS (SELECT DISTINCT line AS domain FROM domain_feed WHERE line IS NOT NULL),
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
       FROM dns_records)
SELECT r.domain, CASE WHEN ends_with(r.low, '.onion') OR EXISTS (SELECT 1 FROM dns d JOIN lists w ON w.kind = 'tor_ip' AND w.entry = d.value WHERE d.key = r.low AND d.rtype = 'A') THEN 1 ELSE 0 END AS value FROM labs r),
f_tldprice AS (WITH dom AS (SELECT DISTINCT line AS domain FROM domain_feed WHERE line IS NOT NULL),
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
price AS (SELECT translate(tld, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS tld, max(price) AS price FROM tld_prices GROUP BY 1)
SELECT r.domain, p.price AS value FROM labs r LEFT JOIN price p ON p.tld = r.labs[-1]),
f_entropy AS (WITH dom AS (SELECT DISTINCT line AS domain FROM domain_feed WHERE line IS NOT NULL),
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
ch AS (SELECT domain, unnest(regexp_extract_all(domain, '(?s).')) AS c FROM dom),
cnt AS (SELECT domain, c, count(*) AS k, sum(count(*)) OVER (PARTITION BY domain) AS n FROM ch GROUP BY domain, c),
h AS (SELECT domain, -sum((k / n) * log2(k / n)) AS e FROM cnt GROUP BY domain)
SELECT d.domain, coalesce(h.e, 0.0) AS value FROM dom d LEFT JOIN h USING (domain)),
f_vowels AS (WITH dom AS (SELECT DISTINCT line AS domain FROM domain_feed WHERE line IS NOT NULL),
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
        FROM split)
SELECT domain, length(regexp_replace(domain, '[^aeiouAEIOU]', '', 'g'))::INT AS value FROM dom),
f_consonants AS (WITH dom AS (SELECT DISTINCT line AS domain FROM domain_feed WHERE line IS NOT NULL),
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
        FROM split)
SELECT domain, length(regexp_replace(domain, '[^b-df-hj-np-tv-zB-DF-HJ-NP-TV-Z]', '', 'g'))::INT AS value FROM dom),
f_length AS (WITH dom AS (SELECT DISTINCT line AS domain FROM domain_feed WHERE line IS NOT NULL),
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
        FROM split)
SELECT domain, length(domain)::INT AS value FROM dom)
SELECT nd.domain, (SELECT value FROM f_numberips WHERE f_numberips.domain = nd.domain) AS numberips, (SELECT value FROM f_ddns WHERE f_ddns.domain = nd.domain) AS ddns, (SELECT value FROM f_idnhattack WHERE f_idnhattack.domain = nd.domain) AS idnhattack, (SELECT value FROM f_favicon WHERE f_favicon.domain = nd.domain) AS favicon, (SELECT value FROM f_strcomparison WHERE f_strcomparison.domain = nd.domain) AS strcomparison, (SELECT value FROM f_webshell WHERE f_webshell.domain = nd.domain) AS webshell, (SELECT value FROM f_domainage WHERE f_domainage.domain = nd.domain) AS domainage, (SELECT value FROM f_dnsttl WHERE f_dnsttl.domain = nd.domain) AS dnsttl, (SELECT value FROM f_fw WHERE f_fw.domain = nd.domain) AS fw, (SELECT value FROM f_numbercountries WHERE f_numbercountries.domain = nd.domain) AS numbercountries, (SELECT value FROM f_subdomains WHERE f_subdomains.domain = nd.domain) AS subdomains, (SELECT value FROM f_hsts WHERE f_hsts.domain = nd.domain) AS hsts, (SELECT value FROM f_iframe WHERE f_iframe.domain = nd.domain) AS iframe, (SELECT value FROM f_sfh WHERE f_sfh.domain = nd.domain) AS sfh, (SELECT value FROM f_formmail WHERE f_formmail.domain = nd.domain) AS formmail, (SELECT value FROM f_msltags WHERE f_msltags.domain = nd.domain) AS msltags, (SELECT value FROM f_phishingbrands WHERE f_phishingbrands.domain = nd.domain) AS phishingbrands, (SELECT value FROM f_tor WHERE f_tor.domain = nd.domain) AS tor, (SELECT value FROM f_tldprice WHERE f_tldprice.domain = nd.domain) AS tldprice, (SELECT value FROM f_entropy WHERE f_entropy.domain = nd.domain) AS entropy, (SELECT value FROM f_vowels WHERE f_vowels.domain = nd.domain) AS vowels, (SELECT value FROM f_consonants WHERE f_consonants.domain = nd.domain) AS consonants, (SELECT value FROM f_length WHERE f_length.domain = nd.domain) AS length FROM new_domain nd
