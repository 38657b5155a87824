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
new_domain AS (SELECT DISTINCT line AS domain FROM domain_feed f WHERE line IS NOT NULL AND NOT EXISTS (SELECT 1 FROM domain_status s WHERE s.domain = f.line))
SELECT n.domain, (SELECT min(seen_at) FROM domain_feed f WHERE f.line = n.domain) AS first_seen,
  coalesce((SELECT list_sort(list(DISTINCT feed) FILTER (feed IS NOT NULL)) FROM domain_feed f WHERE f.line = n.domain), []) AS feeds,
  coalesce((SELECT list_sort(list(DISTINCT value)) FROM dns_records d WHERE translate(d.domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = r.low AND upper(rtype) IN ('A', 'AAAA') AND value <> ''), []) AS addresses,
  (SELECT arg_max({'x': registrar}, (snapshot_at, reg_id)).x FROM registrations g WHERE translate(g.reg_domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = r.reg_domain) AS registrar,
  (SELECT arg_max({'x': url}, (hop, hop_id)).x FROM web_crawl w WHERE translate(w.domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = r.low) AS landing_url,
  (SELECT arg_max({'x': malicious}, (labeled_at, verdict_id)).x FROM verdicts v WHERE translate(v.domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = r.low) AS malicious
FROM new_domain n JOIN reg r ON r.domain = n.domain
