"""Named jobs over a folder of tables, and DuckDB statements of what they return.

Each job function takes ``(spark, tables_dir)`` and returns a DataFrame.  Where
a job's result can be stated in plain SQL, a ``<job>.sql`` file beside its code
states it for DuckDB over the raw tables registered as views; the test suite
compares the two.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The DuckDB SQL stating what job ``name`` returns."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def statements() -> dict[str, str]:
    """Every job name that has a SQL statement, with that statement."""
    return {
        p.name[:-4]: p.read_text()
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    }
