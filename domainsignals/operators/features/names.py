"""Features of the name itself: lexical counts and public-suffix structure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domainsignals.functions.text import (ascii_lower, code_point_length, count_consonants, count_vowels,
                                          labels, shannon_entropy)
from domainsignals.operators.patterns import contained, smallest_distance
from domainsignals.operators.reference import ReferenceLists
from domainsignals.session import written


def idnhattack(domain: Column) -> Column:
    """1 when a label starts with ``xn--`` (any case) or the name holds a non-ASCII character."""
    punycode = F.exists(labels(ascii_lower(domain)), lambda lab: lab.startswith("xn--"))
    non_ascii = domain.rlike(r"[^\x00-\x7F]")
    return F.when(punycode | non_ascii, 1).otherwise(0).cast("int")


def lexical_columns(d: Column) -> dict[str, Column]:
    """``idnhattack, entropy, vowels, consonants, length`` of a name column."""
    return {
        "idnhattack": idnhattack(d),
        "entropy": shannon_entropy(d),
        "vowels": count_vowels(d).cast("int"),
        "consonants": count_consonants(d).cast("int"),
        "length": code_point_length(d).cast("int"),
    }


def lexical(domains: DataFrame) -> DataFrame:
    """``idnhattack, entropy, vowels, consonants, length`` of each name."""
    return domains.select("domain", *[c.alias(n) for n, c in lexical_columns(F.col("domain")).items()])


def registered_domains(domains: DataFrame, lists) -> DataFrame:
    """Split names into public suffix, registered domain, first label and subdomain part.

    Columns ``domain, suffix, reg_domain, label, sub, ddns``. The name is ASCII-lower-cased,
    not trimmed. Every run of its last labels is a candidate suffix; candidates are
    equi-joined with the suffix and dynamic-DNS zone lists (``ReferenceLists``, or
    a ``watch_lists`` DataFrame to load them from), and
    the longest matching suffix wins. ``ddns`` is 1 when the name equals a provider zone
    or lies below one, on a label boundary. The per-domain regrouping reuses the input's
    partitioning on ``domain`` when it has one (as after ``distinct``).
    """
    low = ascii_lower(F.col("domain"))
    labs = labels(low)
    n = F.size(labs)
    cands = domains.select("domain", low.alias("low"), F.explode(F.sequence(F.lit(1), n)).alias("k"))
    cands = cands.select("domain", "low", "k",
                         F.array_join(F.slice(labels(F.col("low")), F.size(labels(F.col("low"))) - F.col("k") + 1,
                                              F.col("k")), ".").alias("cand"))
    table = ReferenceLists.of(lists).suffix_table()
    matched = cands.join(table, cands["cand"] == table["entry"], "left")
    best = (matched.groupBy("domain").agg(
        F.max(F.when(F.col("is_suffix"), F.col("k"))).alias("k"),
        F.max(F.coalesce(F.col("is_ddns"), F.lit(False))).alias("ddns"))
        .withColumn("low", ascii_lower(F.col("domain"))))
    labs2 = labels(F.col("low"))
    n2 = F.size(labs2)
    k = F.col("k")
    label = F.when(k.isNotNull() & (k < n2), F.element_at(labs2, n2 - k))
    ok = label.isNotNull() & (label != "")
    suffix = F.array_join(F.slice(labs2, n2 - k + 1, k), ".")
    sub = F.when(n2 - k - 1 > 0, F.array_join(F.slice(labs2, F.lit(1), n2 - k - 1), "."))
    return best.select(
        "domain",
        F.when(ok, suffix).alias("suffix"),
        F.when(ok, F.concat(label, F.lit("."), suffix)).alias("reg_domain"),
        F.when(ok, label).alias("label"),
        F.when(ok, sub).alias("sub"),
        F.when(F.col("ddns"), 1).otherwise(0).cast("int").alias("ddns"),
        "low",
    )


def impersonated(reg: DataFrame, lists: ReferenceLists) -> DataFrame:
    """``(domain, brand)`` for each brand that a name mentions without belonging to it; for brand lists of any
    length. ``reg`` is read twice; pass a written table."""
    hits = contained(reg.select(F.col("domain").alias("id"), F.col("low").alias("text")), lists.brand_table().select(F.col("brand").alias("pattern")))
    owners = hits.select(F.col("id").alias("domain"), F.col("pattern").alias("brand")).join(lists.brand_table(), "brand")
    own = F.coalesce(F.array_contains("officials", F.col("reg_domain")), F.lit(False))
    return owners.join(reg.select("domain", "reg_domain"), "domain").where(~own).select("domain", "brand")


def with_name_features(reg: DataFrame, lists: ReferenceLists) -> DataFrame:
    """Add ``strcomparison, subdomains, phishingbrands`` to ``registered_domains`` rows (which
    already carry ``ddns``)."""
    table = lists.brands
    if table is None:
        reg = written(reg, "split-names")
        close = smallest_distance(reg, lists.brand_table().select(F.col("brand").alias("pattern")))
        mentions = impersonated(reg, lists).select("domain").distinct().withColumn("mention", F.lit(True))
        reg = reg.join(close, "label", "left").join(mentions, "domain", "left")
    low = F.col("low")
    reg_col = F.col("reg_domain")
    label = F.col("label")
    if table is None:
        strcomp, phish = F.col("distance"), F.coalesce("mention", F.lit(False))
    elif table:
        brand_arr = F.array(*[F.lit(b) for b, _ in table])
        brand_structs = F.array(*[F.struct(F.lit(b).alias("brand"),
                                           F.array(*[F.lit(o) for o in offs]).alias("officials"))
                                  for b, offs in table])
        strcomp = F.when(label.isNotNull(), F.array_min(F.transform(brand_arr, lambda b: F.levenshtein(label, b))))
        phish = F.exists(brand_structs, lambda b: low.contains(b.getField("brand")) & ~F.coalesce(
            F.array_contains(b.getField("officials"), reg_col), F.lit(False)))
    else:
        strcomp = F.lit(None).cast("int")
        phish = F.lit(False)
    subdomains = F.when(reg_col.isNotNull(), F.size(labels(low)) - F.size(labels(reg_col)))
    return reg.select("*", strcomp.cast("int").alias("strcomparison"),
                      subdomains.cast("int").alias("subdomains"),
                      F.when(phish, 1).otherwise(0).cast("int").alias("phishingbrands")).drop("distance", "mention")


def with_price(names: DataFrame, lists: ReferenceLists) -> DataFrame:
    """Add ``tldprice`` to rows with a lower-cased name ``low``."""
    return names.withColumn("tld", F.substring_index("low", ".", -1)).join(lists.price_table(), "tld", "left").drop("tld")
