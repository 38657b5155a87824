"""Caller-defined features in the lookup-response shape.

A feature is a name and a function from the domain column to a value column: a built-in
expression, or a vectorized ``pandas_udf`` when no expression fits. The values come out as
``(domain, feature, body)`` rows with ``{"result": value}`` bodies, so the lookup route
(and any custom catalog that names them) reads them like recorded answers. NULL values
give no row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def custom_responses(domains: DataFrame, features: Mapping[str, Callable[[Column], Column]]) -> DataFrame:
    entries = F.array(*[
        F.struct(F.lit(name).alias("feature"),
                 F.to_json(F.struct(fn(F.col("domain")).alias("result"))).alias("body"),
                 fn(F.col("domain")).isNull().alias("missing"))
        for name, fn in features.items()])
    return (domains.select("domain", F.inline(entries))
            .where(~F.col("missing")).select("domain", "feature", "body"))
