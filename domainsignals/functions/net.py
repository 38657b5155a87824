"""IPv4 parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOTTED_QUAD = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"


def ipv4_to_int(c) -> Column:
    """``a.b.c.d`` as ``a*2^24 + b*2^16 + c*2^8 + d``; NULL unless four decimal parts 0..255."""
    c = F.col(c) if isinstance(c, str) else c
    parts = [F.regexp_extract(c, _DOTTED_QUAD, i).try_cast("bigint") for i in range(1, 5)]
    ok = c.rlike(_DOTTED_QUAD)
    for p in parts:
        ok = ok & (p <= 255)
    value = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(ok, value)
