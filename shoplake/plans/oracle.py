"""Expected-result SQL (DuckDB dialect) that states what some jobs return.

Each ``.sql`` file in ``shoplake/plans/sql`` is written independently of the
Spark plan, over the landed tables registered as views under their names, and
is used by the test suite to check the Spark result row for row.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The expected-result SQL named ``name`` (file ``sql/<name>.sql``)."""
    return resources.files("shoplake.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    folder = resources.files("shoplake.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
