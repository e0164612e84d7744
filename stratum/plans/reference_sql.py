"""Plain-SQL statements of what some jobs compute, for checking them on another engine.

Each ``sql/<job>.sql`` file states a job's result over the raw tables (one view
per table, named after it) in portable SQL.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("stratum.plans").joinpath("sql").iterdir()
                  if p.name.endswith(".sql"))


def statement(name: str) -> str:
    return resources.files("stratum.plans").joinpath("sql", f"{name}.sql").read_text()
