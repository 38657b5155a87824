"""Reference SQL, one file per query, stating in plain SQL (DuckDB dialect, tables as views
under their own names) what the Spark job of the same name returns. The tests compare
each job with its file."""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
