WITH doc AS (SELECT DISTINCT log_id, domain, batch, status, written_at FROM status_log)
SELECT domain, list(row(batch, status, written_at) ORDER BY written_at, log_id) AS history,
       regexp_matches(string_agg(CASE status WHEN 'born' THEN 'b' WHEN 'alive' THEN 'a' ELSE '?' END, '' ORDER BY written_at, log_id), '^b+a*$') AS regular
FROM doc GROUP BY domain
