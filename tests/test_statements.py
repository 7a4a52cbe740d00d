"""Every job with a SQL statement returns exactly the rows DuckDB computes from it."""

from __future__ import annotations

import importlib
import os
import pkgutil

import pytest

import shopfloor.plans as plans
from compare import same_rows
from shopfloor.plans import statements


def _jobs() -> dict:
    found = {}
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"shopfloor.plans.{info.name}")
        for name, fn in vars(module).items():
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


JOBS = _jobs()
NAMES = sorted(n for n in statements() if n in JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_statement(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    ok, message = same_rows(JOBS[name](spark, tables_dir), statements()[name], tables_dir)
    assert ok, message
