WITH lines AS (
    SELECT CAST(received_at AS DATE) AS day, line_id, unnest(string_split(line, chr(10))) AS line, generate_subscripts(string_split(line, chr(10)), 1) AS part
    FROM domain_feed WHERE line IS NOT NULL
)
SELECT day, CAST(coalesce(sum(strlen(line) + 1) OVER (PARTITION BY day ORDER BY line_id, part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS byte_offset,
    line
FROM lines
