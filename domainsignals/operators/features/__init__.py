"""The 23 risk features computed natively from evidence tables.

Each feature is defined on a set of domains (a DataFrame with a ``domain`` column of
distinct names). Evidence is matched on the ASCII-lower-cased name; names that differ
only in ASCII case share one evidence lookup.
"""
