"""Reference SQL for the source-table reports, one file per report.

Each file states in plain SQL (the DuckDB dialect, over tables registered under their
own names) what the Spark report of the same name returns.  The tests run both and
compare them; the jobs themselves never execute these statements.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the reports that have a reference statement."""
    return sorted(p.name.removesuffix(".sql") for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))


def statement(name: str) -> str:
    """The reference SQL of report ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
