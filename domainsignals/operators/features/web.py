"""Features of the crawled landing page and its redirect chain.

The landing page of a name is its crawl row with the highest hop (ties to the greater
``hop_id``), matched on the ASCII-lower-cased name. Pages are read lower-cased with
comments removed; tags are extracted by regular expressions, then their attributes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domainsignals.functions import html as H
from domainsignals.functions.text import ascii_lower
from domainsignals.operators.patterns import contained


def landing_pages(web_crawl: DataFrame, key: Column | None = None, with_html: bool = True) -> DataFrame:
    """Per crawled name (``key``, lower-cased by default): the landing row and redirect count.

    Columns ``key, hop, hop_id, url, http_status, sts_header, html, hops, fw``. Without ``with_html`` the page
    is neither read nor shuffled, and ``html`` is null.
    """
    key = ascii_lower(F.col("domain")) if key is None else key
    html = F.col("html") if with_html else F.lit(None).cast("string").alias("html")
    landing = F.max(F.struct("hop", "hop_id", "url", "http_status", "sts_header", html)).alias("l")
    return (web_crawl.groupBy(key.alias("key"))
            .agg(landing, F.count(F.lit(1)).alias("hops"),
                 F.sum(F.when(F.col("http_status").between(300, 399), 1).otherwise(0)).cast("bigint").alias("fw"))
            .select("key", "l.*", "hops", "fw"))


def pages_with_shells(pages: DataFrame, signatures: DataFrame) -> DataFrame:
    """``(key, has_shell)`` for landing pages that contain one of any number of ``signatures`` ``(pattern)``."""
    found = contained(pages.select(F.col("key").alias("id"), H.page_text(F.col("html")).alias("text")), signatures)
    return found.select(F.col("id").alias("key")).distinct().withColumn("has_shell", F.lit(True))


def _positive_max_age(header: Column) -> Column:
    directives = F.split(F.lower(header), ";", -1)
    found = F.exists(directives, lambda d: d.rlike(r"^\s*max-age\s*=\s*0*[1-9][0-9]*\s*$"))
    return F.when(header.isNull(), F.lit(False)).otherwise(found)


def with_web_features(rows: DataFrame, reg_domain: Column, signatures: list[str] | Column) -> DataFrame:
    """Add ``favicon, webshell, fw, hsts, iframe, sfh, formmail, msltags`` to rows that carry
    a (left-joined) ``landing_pages`` row and the name's ``reg_domain``.

    With no crawl row every feature is NULL; with a NULL landing HTML the HTML features
    are NULL while ``fw`` and ``hsts`` still count. ``signatures`` are those of web shells, or a column that
    says whether the page has one.
    """
    crawled = F.col("hops").isNotNull()
    text = H.page_text(F.col("html"))
    has_html = F.col("html").isNotNull()
    links = H.tags(F.col("text"), "link")
    forms = H.tags(F.col("text"), "form")
    metas = H.tags(F.col("text"), "meta")
    scripts = H.tags(F.col("text"), "script")
    reg = F.col("_reg")

    def ext(url):
        return H.is_external(url, reg)

    favicon = F.exists(links, lambda t: F.coalesce(H.attr_value(t, "rel").contains("icon"), F.lit(False))
                       & F.coalesce(ext(H.attr_value(t, "href")), F.lit(False)))
    def action(t):
        return H.attr_value(t, "action")

    sfh = F.exists(forms, lambda t: F.coalesce(
        action(t).rlike(r"^\s*$") | (action(t) == "about:blank") | ext(action(t)), F.lit(False)))
    formmail = F.exists(forms, lambda t: F.coalesce(action(t).rlike(r"^\s*mailto:"), F.lit(False)))
    def values(tags, name):
        return F.flatten(F.transform(tags, lambda t: F.transform(H.attrs(t, (name,)), lambda a: a.getField("url"))))

    urls = F.concat(values(metas, "content"), values(scripts, "src"), values(links, "href"))
    n_urls = F.size(F.col("_urls"))
    n_ext = F.size(F.filter(F.col("_urls"), lambda u: ext(u)))
    msltags = F.when(n_urls > 0, n_ext / n_urls).otherwise(F.lit(0.0))
    if isinstance(signatures, Column):
        shell = signatures
    elif signatures:
        shell = F.exists(F.array(*[F.lit(s) for s in signatures]), lambda s: F.col("text").contains(s))
    else:
        shell = F.lit(False)

    def flag(c):
        return F.when(has_html, F.when(c, 1).otherwise(0)).cast("int")

    page_cols = ["key", "hop", "hop_id", "url", "http_status", "sts_header", "html", "hops", "fw"]
    staged = rows.select("*", reg_domain.alias("_reg"), text.alias("text"))
    staged = staged.select("*", urls.alias("_urls"))
    return staged.select(
        *[c for c in rows.columns if c not in page_cols],
        flag(favicon).alias("favicon"),
        flag(shell).alias("webshell"),
        F.col("fw"),
        F.when(crawled, F.when(_positive_max_age(F.col("sts_header")), 1).otherwise(0)).cast("int").alias("hsts"),
        flag(F.col("text").rlike(r"<iframe[\s>/]")).alias("iframe"),
        flag(sfh).alias("sfh"),
        flag(formmail).alias("formmail"),
        F.when(has_html, msltags).cast("double").alias("msltags"),
    )
