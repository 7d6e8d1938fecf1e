"""Ready-made jobs over the landed feed tables.

Each public job is a function ``(spark, tables_dir, **params) -> DataFrame``
that reads the Parquet tables under ``tables_dir``.  Some jobs have a DuckDB
statement beside them (``<job>.sql``) that states the same result over the
same tables; the test suite compares the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement stored beside the job ``name`` (views named like the tables)."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()
