"""Text functions over domain names and request templates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(c) -> Column:
    """Lower-case ASCII letters only; every other character is kept as it is."""
    return F.translate(_as_col(c), _UPPER, _LOWER)


def form_url_encode(c) -> Column:
    """Form encoding of the UTF-8 bytes: ``A-Z a-z 0-9 . - * _`` stay, space becomes ``+``,
    every other byte ``%XX`` in upper-case hex."""
    return F.url_encode(_as_col(c))


def render_request_url(template, feature, domain) -> Column:
    """Replace every ``FEATURE`` by the feature name, then every ``DOMAIN`` by the encoded
    domain. Both replacements are literal, so ``$`` or ``/`` in a domain cannot change
    the request."""
    t = F.lit(template) if isinstance(template, str) else template
    return F.replace(F.replace(t, F.lit("FEATURE"), _as_col(feature)), F.lit("DOMAIN"),
                     form_url_encode(domain))


def code_point_length(c) -> Column:
    """Number of Unicode code points."""
    return F.length(_as_col(c))


def count_vowels(c) -> Column:
    """Count of ASCII vowels, either case."""
    return F.regexp_count(_as_col(c), F.lit("[aeiouAEIOU]"))


def count_consonants(c) -> Column:
    """Count of ASCII consonants (``y`` included), either case."""
    return F.regexp_count(_as_col(c), F.lit("[b-df-hj-np-tv-zB-DF-HJ-NP-TV-Z]"))


def shannon_entropy(c) -> Column:
    """Shannon entropy in bits of the code points of a string; 0.0 for the empty string."""
    def entropy_of(chars: Column) -> Column:
        n = F.size(chars).cast("double")
        # Occurrences of each distinct character: the array size minus its size without it.
        counts = F.transform(F.array_distinct(chars), lambda ch: n - F.size(F.array_remove(chars, ch)))
        h = F.aggregate(counts, F.lit(0.0), lambda acc, k: acc - (k / n) * F.log2(k / n))
        return F.when(n > 0, h).otherwise(F.lit(0.0))

    # Bind the character array once: an outer expression used inside a lambda would be
    # evaluated again on every call.
    chars = F.regexp_extract_all(_as_col(c), F.lit("(?s)."), 0)
    return F.element_at(F.transform(F.array(chars), entropy_of), 1)


def labels(c) -> Column:
    """Dot-separated labels; empty labels are kept."""
    return F.split(_as_col(c), r"\.", -1)
