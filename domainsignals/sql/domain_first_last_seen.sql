SELECT line AS domain, min(seen_at) AS first_seen, max(seen_at) AS last_seen, min(received_at) AS first_received,
       max(received_at) AS last_received, count(DISTINCT line_id) AS lines, count(DISTINCT feed) AS feeds
FROM domain_feed WHERE line IS NOT NULL GROUP BY line
