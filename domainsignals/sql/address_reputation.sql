WITH verdict AS (SELECT translate(domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name, arg_max(malicious, (labeled_at, verdict_id)) AS malicious FROM verdicts GROUP BY 1),
served AS (SELECT value AS address, translate(domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name, max(observed_at) AS seen_at FROM dns_records
           WHERE upper(rtype) IN ('A', 'AAAA') AND value <> '' AND domain IS NOT NULL GROUP BY 1, 2)
SELECT address, count(*) AS domains, count(*) FILTER (malicious = 1) AS malicious, count(*) FILTER (malicious = 0) AS benign,
  count(*) FILTER (malicious = 1) / nullif(count(malicious), 0) AS malicious_share, max(seen_at) FILTER (malicious = 1) AS last_malicious_at
FROM served LEFT JOIN verdict USING (name) GROUP BY address
