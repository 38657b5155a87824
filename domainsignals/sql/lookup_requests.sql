WITH new_domain AS (SELECT DISTINCT line AS domain FROM domain_feed f WHERE line IS NOT NULL AND NOT EXISTS (SELECT 1 FROM domain_status s WHERE s.domain = f.line)), catalog AS (SELECT * FROM (VALUES (1,'numberips'),(2,'ddns'),(3,'idnhattack'),(4,'favicon'),(5,'strcomparison'),(6,'webshell'),(7,'domainage'),(8,'dnsttl'),(9,'fw'),(10,'numbercountries'),(11,'subdomains'),(12,'hsts'),(13,'iframe'),(14,'sfh'),(15,'formmail'),(16,'msltags'),(17,'phishingbrands'),(18,'tor'),(19,'tldprice'),(20,'entropy'),(21,'vowels'),(22,'consonants'),(23,'length')) AS t(pos, feature))
SELECT n.domain, c.feature,
  replace(replace('https://intel.invalid/v1/FEATURE/DOMAIN', 'FEATURE', c.feature), 'DOMAIN',
    replace(replace(replace(url_encode(n.domain), '%20', '+'), '%2A', '*'), '~', '%7E')) AS url
FROM new_domain n CROSS JOIN catalog c
