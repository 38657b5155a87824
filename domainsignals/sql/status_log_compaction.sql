SELECT domain, CASE WHEN bool_or(coalesce(status = 'alive', false)) THEN 'alive' ELSE 'born' END AS status,
       max(written_at) AS written_at, count(*) AS docs
FROM domain_status GROUP BY domain
