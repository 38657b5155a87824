SELECT domain, CASE WHEN bool_or(coalesce(status = 'alive', false)) THEN 'alive' ELSE 'born' END AS status
FROM domain_status GROUP BY domain
