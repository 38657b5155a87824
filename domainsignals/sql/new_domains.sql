WITH new_domain AS (SELECT DISTINCT line AS domain FROM domain_feed f WHERE line IS NOT NULL AND NOT EXISTS (SELECT 1 FROM domain_status s WHERE s.domain = f.line))
SELECT domain FROM new_domain
