WITH u AS (SELECT DISTINCT ON (line_id) * FROM domain_feed),
bad AS (SELECT line_id FROM u WHERE line IS NOT NULL AND (
  line = '' OR regexp_matches(line, '^[ \t\r\n]|[ \t\r\n]$') OR length(line) > 253
  OR regexp_matches(line, '[^\p{L}\p{Nd}.\-]') OR len(string_split(line, '.')) < 2
  OR len(list_filter(string_split(line, '.'), lambda x: x = '' OR length(x) > 63 OR starts_with(x, '-') OR ends_with(x, '-'))) > 0)),
r AS (SELECT feed, count(*) AS n FROM domain_feed GROUP BY feed),
l AS (SELECT feed, count(*) AS lines,
        count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(seen_at) > 3600000000) AS late,
        count(*) FILTER (WHERE seen_at IS NULL) AS no_seen_at,
        count(*) FILTER (WHERE line_id IN (SELECT line_id FROM bad)) AS invalid
      FROM u GROUP BY feed)
SELECT l.feed, l.lines, r.n - l.lines AS copies, l.late, l.no_seen_at, l.invalid
FROM l JOIN r ON l.feed IS NOT DISTINCT FROM r.feed
