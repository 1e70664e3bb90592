"""Plain-SQL statements of what the jobs compute, over views named after the tables.

Each ``<name>.sql`` file states, in portable SQL, the result of the job of
the same name with its default parameters.  The test suite runs them on
DuckDB over the same Parquet files and compares them with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def load_sql(name: str, folder: str | None = None) -> str:
    """The SQL text of ``<name>.sql`` (in the sub-folder ``folder`` if given)."""
    root = resources.files(__name__)
    if folder:
        root = root.joinpath(folder)
    return root.joinpath(f"{name}.sql").read_text()


def available(folder: str | None = None) -> list[str]:
    """Names of all SQL statements (of the sub-folder ``folder`` if given)."""
    root = resources.files(__name__)
    if folder:
        root = root.joinpath(folder)
    return sorted(p.name[:-4] for p in root.iterdir() if p.name.endswith(".sql"))
