WITH u AS (SELECT DISTINCT ON (line_id) line_id, line FROM domain_feed WHERE line IS NOT NULL),
r AS (SELECT line_id, line, CASE
  WHEN line = '' THEN 'empty'
  WHEN regexp_matches(line, '^[ \t\r\n]|[ \t\r\n]$') THEN 'whitespace'
  WHEN length(line) > 253 THEN 'too_long'
  WHEN regexp_matches(line, '[^\p{L}\p{Nd}.\-]') THEN 'bad_char'
  WHEN len(string_split(line, '.')) < 2 OR len(list_filter(string_split(line, '.'), lambda x: x = '' OR length(x) > 63 OR starts_with(x, '-') OR ends_with(x, '-'))) > 0 THEN 'bad_label'
  END AS reason FROM u)
SELECT line_id, line, reason FROM r WHERE reason IS NOT NULL
