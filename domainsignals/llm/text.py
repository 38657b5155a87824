"""Column helpers shared by the document operators: words, bindings and word shingles."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), lambda w: w != "")


def plain_words(text: Column) -> Column:
    """Lower-cased runs of letters, marks and digits, for comparing texts regardless of
    case and punctuation."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def shingles(tokens: Column, size: int = 5) -> Column:
    """Distinct 64-bit hashes of the runs of ``size`` tokens. A shorter, non-empty text is one
    shingle; a text without tokens has none."""
    def runs(t: Column) -> Column:
        many = F.transform(F.sequence(F.lit(1), F.size(t) - size + 1),
                           lambda i: F.xxhash64(*[F.element_at(t, i + k) for k in range(size)]))
        return (F.when(F.size(t) >= size, F.array_distinct(many))
                .when(F.size(t) > 0, F.array(F.xxhash64(t)))
                .otherwise(F.array().cast("array<bigint>")))
    return let(tokens, runs)
