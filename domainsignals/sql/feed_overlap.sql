WITH s AS (SELECT DISTINCT feed, line FROM domain_feed WHERE feed IS NOT NULL AND line IS NOT NULL),
f AS (SELECT feed, count(*) AS n FROM s GROUP BY feed),
p AS (SELECT a.feed AS feed_a, b.feed AS feed_b, a.n AS na, b.n AS nb FROM f a JOIN f b ON a.feed < b.feed),
sh AS (SELECT a.feed AS feed_a, b.feed AS feed_b, count(*) AS shared FROM s a JOIN s b ON a.line = b.line AND a.feed < b.feed GROUP BY 1, 2)
SELECT p.feed_a, p.feed_b, coalesce(sh.shared, 0) AS shared, na - coalesce(sh.shared, 0) AS only_a, nb - coalesce(sh.shared, 0) AS only_b,
       CASE WHEN na + nb - coalesce(sh.shared, 0) > 0 THEN coalesce(sh.shared, 0) / (na + nb - coalesce(sh.shared, 0)) END AS jaccard
FROM p LEFT JOIN sh USING (feed_a, feed_b)
