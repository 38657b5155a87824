"""Spark-native detection, tracking and enrichment of newly seen internet domain names.

A feed of host names is deduplicated against a status store; each new domain is
recorded as ``born`` (and ``alive`` when its liveness lookup answers 1), enriched with
23 lexical, DNS, registration and web-page risk features, and emitted as a model row.
Everything runs as DataFrame / Spark SQL / Structured Streaming plans.
"""

from domainsignals.catalog import CATALOG

__all__ = ["CATALOG"]
