"""Every job that has a reference SQL statement must return the same rows as DuckDB over the same tables."""

from __future__ import annotations

import importlib
import os
import pkgutil

import pytest

import tessera.plans
from conftest import assert_same_rows, duck


def _pairs():
    out = []
    for info in pkgutil.iter_modules(tessera.plans.__path__):
        mod = importlib.import_module(f"tessera.plans.{info.name}")
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(mod, name[:-4].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, name), id=f"{info.name}.{fn.__name__}"))
    return out


@pytest.mark.parametrize("job,sql", _pairs())
def test_matches_reference_sql(spark, sf01, job, sql):
    got = job(spark, sf01).collect()
    want = duck(sf01, sql)
    assert_same_rows(got, want)


@pytest.mark.parametrize("job,sql", _pairs())
def test_matches_reference_sql_on_odd_rows(spark, data_dir, job, sql):
    """The same comparison on a copy of the tables with NULLs, repeated rows and repeated keys."""
    odd = os.path.join(data_dir, "odd")
    got = job(spark, odd).collect()
    want = duck(odd, sql)
    assert_same_rows(got, want)
