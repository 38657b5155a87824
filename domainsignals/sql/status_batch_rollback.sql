WITH both_ways AS (
  SELECT domain, CASE WHEN bool_or(status = 'alive') THEN 'alive' ELSE 'born' END AS status_before,
    CASE WHEN count(*) FILTER (batch IS NULL OR batch < 10000) = 0 THEN NULL
         WHEN bool_or(status = 'alive') FILTER (batch IS NULL OR batch < 10000) THEN 'alive' ELSE 'born' END AS status_after
  FROM status_log GROUP BY domain)
SELECT * FROM both_ways WHERE status_before IS DISTINCT FROM status_after
