"""Jobs over a folder of landed input tables.

Every public job takes ``(spark, tables_dir)`` and returns a DataFrame; the
reference SQL beside a job (``<job>.sql``) states the same result over the
same tables and is used by the tests.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the reference SQL ``<name>.sql`` kept beside the jobs."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
