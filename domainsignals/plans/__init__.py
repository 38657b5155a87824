"""End-to-end jobs that read, enrich and write: the status store and the enrichment run."""
