WITH land AS (SELECT domain, html FROM (SELECT *, row_number() OVER (PARTITION BY domain ORDER BY hop DESC, hop_id DESC) AS rn FROM web_crawl) WHERE rn = 1 AND html IS NOT NULL),
dom AS (SELECT domain FROM land),
labs AS (SELECT domain, translate(domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS low, string_split(translate(domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '.') AS labs FROM dom),
lists AS (SELECT DISTINCT kind, translate(entry, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS entry FROM watch_lists),
cand AS (SELECT domain, low, labs, k, array_to_string(list_slice(labs, len(labs) - k + 1, len(labs)), '.') AS cand
         FROM (SELECT domain, low, labs, unnest(range(1, len(labs) + 1)) AS k FROM labs)),
best AS (SELECT c.domain, any_value(c.labs) AS labs,
                max(CASE WHEN EXISTS (SELECT 1 FROM lists l WHERE l.kind = 'suffix' AND l.entry = c.cand) THEN c.k END) AS k
         FROM cand c GROUP BY c.domain),
split AS (SELECT domain, labs, k, CASE WHEN k < len(labs) THEN labs[len(labs) - k] END AS lab FROM best),
reg AS (SELECT domain, CASE WHEN lab <> '' THEN lab || '.' || array_to_string(list_slice(labs, len(labs) - k + 1, len(labs)), '.') END AS reg_domain FROM split),
page AS (SELECT l.domain, r.reg_domain, regexp_replace(lower(l.html), '(?s)<!--.*?-->', '', 'g') AS text FROM land l JOIN reg r USING (domain)),
links AS (SELECT domain, reg_domain, flatten(list_transform(regexp_extract_all(text, '<[a-z][a-z0-9-]*(?:[\s/][^>]*)?>'),
   lambda t: list_transform(regexp_extract_all(t, '\s(?:href|src|action)\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))'),
     lambda m: {'tag': regexp_extract(t, '^<([a-z][a-z0-9-]*)', 1), 'attr': regexp_extract(m, '^\s(href|src|action)\s*=', 1),
               'url': concat(regexp_extract(m, '\s(?:href|src|action)\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 1), regexp_extract(m, '\s(?:href|src|action)\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 2), regexp_extract(m, '\s(?:href|src|action)\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', 3))}))) AS l FROM page),
rows AS (SELECT domain, reg_domain, i AS pos, l[i] AS x FROM (SELECT *, unnest(range(1, len(l) + 1)) AS i FROM links))
SELECT domain, pos::INT AS pos, x.tag AS tag, x.attr AS attr, x.url AS url, (CASE WHEN NOT regexp_matches(x.url, '^(?:https?:)?//') THEN false WHEN reg_domain IS NULL THEN true ELSE NOT (regexp_extract(x.url, '^(?:https?:)?//([^/:?#]*)', 1) = reg_domain OR ends_with(regexp_extract(x.url, '^(?:https?:)?//([^/:?#]*)', 1), '.' || reg_domain)) END) AS external FROM rows
