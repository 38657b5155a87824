"""The working record's feature map: set, read and flatten."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from domainsignals.functions import json as J


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def put_feature(features, name: str, value) -> Column:
    """The map with ``name`` set to ``value``, replacing an earlier value of that name.

    ``map_concat`` alone rejects a repeated key, so the old entry is filtered out first.
    """
    m = _as_col(features)
    v = F.lit(value) if isinstance(value, str) else value
    return F.map_concat(F.map_filter(m, lambda k, _: k != F.lit(name)), F.create_map(F.lit(name), v))


def get_feature(features, name: str) -> Column:
    """The body stored under ``name``; NULL when absent."""
    return F.try_element_at(_as_col(features), F.lit(name))


def join_feature_lists(features, names: Sequence[str] | None = None, compat: bool = False) -> Column:
    """``struct(feature_keys, feature_values)`` of a map of name to response body.

    Names come in ``names`` order (the map's sorted keys when not given); each value is the
    body's ``result``. A missing result leaves an empty slot, or no slot with ``compat``.
    """
    m = _as_col(features)
    keys = F.array(*[F.lit(n) for n in names]) if names is not None else F.array_sort(F.map_keys(m))
    results = F.transform(keys, lambda k: J.result_text(F.try_element_at(m, k)))
    values = F.array_join(results, ";") if compat else F.array_join(results, ";", "")
    return F.struct(F.array_join(keys, ";").alias("feature_keys"), values.alias("feature_values"))
