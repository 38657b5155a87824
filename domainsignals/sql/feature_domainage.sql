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
created AS (SELECT key, created FROM (SELECT translate(reg_domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key, created, row_number() OVER (PARTITION BY translate(reg_domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') ORDER BY snapshot_at DESC, reg_id DESC) AS rn FROM registrations WHERE created IS NOT NULL) WHERE rn = 1)
SELECT r.domain, (DATE '2026-04-01' - c.created)::INT AS value FROM reg r LEFT JOIN created c ON c.key = r.reg_domain
