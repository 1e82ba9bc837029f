"""End-to-end jobs. Each takes ``(spark, root)``, reads the tables under ``root`` and returns a DataFrame.

The reference SQL beside a job (``<name>.sql``) states the same result for DuckDB over the
same tables, registered as views under their table names; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement of what job ``name`` returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
