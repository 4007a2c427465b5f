"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file computes the result of the job of the same name in
:mod:`rosterline.jobs` over the tables registered as views under their own
names. Tests run both and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
