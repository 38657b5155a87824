"""The ordered feature catalog shared by the lookup and native routes."""

from __future__ import annotations

# The 23 named risk features, in the order the model rows list them.
CATALOG: tuple[str, ...] = (
    "numberips", "ddns", "idnhattack", "favicon", "strcomparison", "webshell",
    "domainage", "dnsttl", "fw", "numbercountries", "subdomains", "hsts", "iframe",
    "sfh", "formmail", "msltags", "phishingbrands", "tor", "tldprice", "entropy",
    "vowels", "consonants", "length",
)

# The feature whose result decides liveness.
LIVENESS_FEATURE = "numberips"


def catalog_frame(spark, names=CATALOG):
    """Small DataFrame ``(pos INT, feature STRING)`` for an ordered feature list."""
    rows = [(i + 1, n) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "pos INT, feature STRING")
