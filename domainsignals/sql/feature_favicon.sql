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
crawl AS (SELECT *, translate(domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM web_crawl),
land AS (SELECT key, html, sts_header FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY hop DESC, hop_id DESC) AS rn FROM crawl) WHERE rn = 1),
hops AS (SELECT key, count(*) FILTER (WHERE http_status BETWEEN 300 AND 399) AS fw FROM crawl GROUP BY key),
page AS (SELECT r.domain, r.reg_domain, l.html, l.sts_header, l.key IS NOT NULL AS crawled,
                CASE WHEN l.html IS NOT NULL THEN regexp_replace(lower(l.html), '(?s)<!--.*?-->', '', 'g') END AS text
         FROM reg r LEFT JOIN land l ON l.key = r.low)
SELECT domain, CASE WHEN text IS NULL THEN NULL WHEN len(list_filter(regexp_extract_all(text, '<link(?:[\s/][^>]*)?>'), lambda x: coalesce(contains(concat(regexp_extract(x, '\srel\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 1), regexp_extract(x, '\srel\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 2), regexp_extract(x, '\srel\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 3)), 'icon') AND regexp_matches(x, '\srel\s*='), false) AND regexp_matches(x, '\shref\s*=') AND (CASE WHEN NOT regexp_matches(concat(regexp_extract(x, '\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 1), regexp_extract(x, '\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 2), regexp_extract(x, '\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 3)), '^(?:https?:)?//') THEN false WHEN reg_domain IS NULL THEN true ELSE NOT (regexp_extract(concat(regexp_extract(x, '\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 1), regexp_extract(x, '\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 2), regexp_extract(x, '\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 3)), '^(?:https?:)?//([^/:?#]*)', 1) = reg_domain OR ends_with(regexp_extract(concat(regexp_extract(x, '\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 1), regexp_extract(x, '\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 2), regexp_extract(x, '\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 3)), '^(?:https?:)?//([^/:?#]*)', 1), '.' || reg_domain)) END))) > 0 THEN 1 ELSE 0 END AS value FROM page
