"""Every query with expected-result SQL returns the rows its SQL states."""

from __future__ import annotations

import importlib
import inspect

import pytest

from tests.conftest import duck_views
from tests.frames import assert_same_rows

MODULES = ["stages", "reports", "kpis", "jobs", "customers", "baskets", "maintenance"]


def _cases():
    cases = []
    for base in MODULES:
        queries = importlib.import_module(f"retail_star.plans.{base}")
        sql = importlib.import_module(f"retail_star.plans.{base}_sql")
        for const, text in vars(sql).items():
            if not const.endswith("_SQL") or not isinstance(text, str):
                continue
            name = const[: -len("_SQL")].lower()
            fn = getattr(queries, name, None)
            if fn is None:
                fn = getattr(importlib.import_module("retail_star.plans.reports"), name, None)
            if fn is not None and inspect.isfunction(fn):
                cases.append(pytest.param(fn, text, id=name))
    return cases


@pytest.mark.parametrize("query, sql", _cases())
def test_query_matches_sql(spark, sf_small, query, sql):
    expected = duck_views(sf_small).sql(sql).df()
    assert_same_rows(query(spark, sf_small), expected)
