"""DuckDB statements stating what each named query returns.

Each ``NAME.sql`` holds the final SELECT of query ``NAME``; ``common.sql``
holds the definitions they share (parsing, edges, pairs, current profiles,
ages).  They run over views named after the input tables and serve as an
independent check of the Spark plans.  ``as_of`` is the run date and ``k``
takes its default.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The complete DuckDB statement of query ``name``."""
    folder = resources.files(__name__)
    common = folder.joinpath("common.sql").read_text(encoding="utf-8")
    final = folder.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return common + final


def names() -> list[str]:
    """Queries that have a statement."""
    folder = resources.files(__name__)
    return sorted(
        p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql") and p.name != "common.sql"
    )
