"""Near-duplicate landing pages: every pair whose texts are similar enough.

A page's text is the run of its letter-or-digit tokens (lower-cased HTML); its shingles
are the distinct 5-token runs, hashed to 64 bits. Pages with equal shingle sets are compared
once, whatever the number of domains that serve them. Two sets of a Jaccard index of at least
``threshold`` must share one of their rarest shingles: of ``n`` shingles, all but
``threshold * n`` and one more. Only those shingles are joined, so no similar pair is missed
and text that many pages have in common brings no pages together. The pairs found are
scored with their exact Jaccard index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domainsignals.operators.features.web import landing_pages
from domainsignals.session import written

SHINGLE = 5


def page_shingles(web_crawl: DataFrame) -> DataFrame:
    """``(domain, shingles)`` for landing pages (status 200, HTML present) of each exact
    crawled domain with at least ``SHINGLE`` tokens; shingles are distinct 64-bit hashes."""
    pages = landing_pages(web_crawl, F.col("domain")).where((F.col("http_status") == 200) & F.col("html").isNotNull())
    tokens = F.regexp_extract_all(F.lower(F.col("html")), F.lit(r"[\p{L}\p{Nd}]+"), 0)
    with_tokens = pages.select(F.col("key").alias("domain"), tokens.alias("t")).where(F.size("t") >= SHINGLE)
    runs = F.transform(F.sequence(F.lit(1), F.size("t") - SHINGLE + 1),
                       lambda i: F.xxhash64(F.array_join(F.slice(F.col("t"), i, SHINGLE), " ")))
    return with_tokens.select("domain", F.array_distinct(runs).alias("shingles"))


def rarest_shingles(sets: DataFrame, threshold: float) -> DataFrame:
    """``(page, size, shingle)``: the shingles through which a similar page must be found."""
    each = sets.select("page", F.explode("shingles").alias("shingle"))
    pages = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("pages"))
    ranked = each.join(pages, "shingle").groupBy("page").agg(F.sort_array(F.collect_list(F.struct("pages", "shingle"))).alias("r"))
    size = F.size("r")
    enough = size - F.ceil(size * F.lit(threshold) - 1e-9).cast("int") + 1
    return (ranked.select("page", size.alias("size"), F.explode(F.slice("r", F.lit(1), enough)).alias("s"))
            .where("s.pages > 1").select("page", "size", "s.shingle"))


def near_duplicate_pairs(shingles: DataFrame, threshold: float = 0.9) -> DataFrame:
    """``(domain_a, domain_b, similarity)`` with ``domain_a < domain_b`` and exact Jaccard
    ``similarity >= threshold``."""
    ordered = shingles.select("domain", F.sort_array("shingles").alias("shingles"))
    pages = written(ordered.withColumn("page", F.md5(F.col("shingles").cast("string"))), "pages")
    sets = written(pages.select("page", "shingles").dropDuplicates(["page"]), "page-sets")
    domains = pages.select("page", "domain")

    rare = written(rarest_shingles(sets, threshold), "rare-shingles")
    a, b = (rare.select("shingle", F.col("page").alias(f"page_{x}"), F.col("size").alias(f"size_{x}")) for x in "ab")
    candidates = (a.join(b, "shingle").where("page_a < page_b")
                  .where(F.least("size_a", "size_b") >= F.greatest("size_a", "size_b") * F.lit(threshold) - 1e-9)
                  .select("page_a", "page_b").distinct())
    common = F.size(F.array_intersect("set_a", "set_b"))
    similar = (candidates.join(sets.toDF("page_a", "set_a"), "page_a").join(sets.toDF("page_b", "set_b"), "page_b")
               .select("page_a", "page_b", (common / (F.size("set_a") + F.size("set_b") - common)).alias("similarity"))
               .where(F.col("similarity") >= threshold))

    equal = sets.select(F.col("page").alias("page_a"), F.col("page").alias("page_b"), F.lit(1.0).alias("similarity"))
    return (similar.union(equal).join(domains.toDF("page_a", "one"), "page_a").join(domains.toDF("page_b", "other"), "page_b")
            .where((F.col("page_a") != F.col("page_b")) | (F.col("one") < F.col("other")))
            .select(F.least("one", "other").alias("domain_a"), F.greatest("one", "other").alias("domain_b"), "similarity"))
