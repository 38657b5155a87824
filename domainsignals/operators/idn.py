"""Internationalised names as a reader sees them, with the scripts they are written in.

A registrar stores ``xn--pypal-4ve.test``; a browser shows ``pаypal.test`` with a Cyrillic ``а``. Names that mix scripts
within one label are the usual way to imitate another name.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domainsignals.operators.features.names import idnhattack

PREFIX = "xn--"
NO_SCRIPT = {"Common", "Inherited", "Unknown"}
# Written together in Chinese, Japanese and Korean, so no sign of a mixture.
EAST_ASIAN = {"Han", "Hiragana", "Katakana", "Hangul", "Bopomofo"}
SPECIAL_CASE = {"SIGNWRITING": "SignWriting"}


def script_names(spark: SparkSession) -> tuple[str, ...]:
    """Unicode's scripts, spelt as in its ``Scripts.txt``."""
    names = [str(s) for s in getattr(spark.sparkContext._jvm, "java.lang.Character$UnicodeScript").values()]
    return tuple(SPECIAL_CASE.get(n, n.title()) for n in names)


@lru_cache(maxsize=100_000)
def script(character: str, names: tuple[str, ...]) -> str:
    """The one of the named scripts that a character belongs to."""
    for name in names:
        try:
            if regex.match(rf"\p{{Script={name}}}", character):
                return name
        except regex.error:  # a script that one of the two libraries doesn't know yet
            continue
    return "Unknown"


def decode_label(label: str) -> str | None:
    """What an ``xn--`` label stands for, or None if it is not valid Punycode."""
    rest = label[len(PREFIX):]
    if rest.startswith("-") and "-" not in rest[1:]:  # a delimiter without anything before it
        return None
    try:
        shown = rest.encode("ascii").decode("punycode")
        shown.encode("utf-8")  # refuses surrogates
        return shown
    except UnicodeError:
        return None


def show(name: str) -> tuple[str, int]:
    """The name with its ``xn--`` labels decoded, and how many of them could not be."""
    labels = name.split(".")
    decoded = [decode_label(x) if x[:4].lower() == PREFIX else x for x in labels]
    return ".".join(x if d is None else d for x, d in zip(labels, decoded, strict=True)), decoded.count(None)


def decoded_names(domains: DataFrame) -> DataFrame:
    """``(domain, shown, undecoded, scripts, mixed)`` for each name that is or may be internationalised.

    ``undecoded`` counts ``xn--`` labels that don't decode and stay as they are; ``scripts`` are those of the shown name,
    in order; ``mixed`` says that one label has letters of several.
    """
    names = script_names(domains.sparkSession)

    def scripts(text: str) -> set[str]:
        return {script(c, names) for c in set(text)} - NO_SCRIPT

    def describe(column: pd.Series) -> pd.DataFrame:
        rows = []
        for name in column:
            shown, undecoded = show(name)
            mixed = any(len({"East Asian" if s in EAST_ASIAN else s for s in scripts(label)}) > 1 for label in shown.split("."))
            rows.append((shown, undecoded, sorted(scripts(shown)), mixed))
        return pd.DataFrame(rows, columns=["shown", "undecoded", "scripts", "mixed"])

    described = F.pandas_udf(describe, "shown string, undecoded int, scripts array<string>, mixed boolean")
    candidates = domains.select("domain").where(idnhattack(F.col("domain")) == 1)
    return candidates.select("domain", described("domain").alias("d")).select("domain", "d.*")
