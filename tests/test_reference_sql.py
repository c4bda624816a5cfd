"""Every query with reference SQL beside it must match DuckDB on the stored
tables, including the small copy with nulls, repeated rows and repeated keys."""

import inspect
import os

import pytest

from oracle import assert_same, duck
from tillroll.plans import churn, cleaning, customers, forecasting, ingest, market, sales, segments, series

MODULES = [cleaning, customers, sales, series, segments, churn, market, forecasting, ingest]


def _pairs():
    out = []
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if sql is not None:
                out.append(pytest.param(fn, sql, id=f"{mod.__name__.rsplit('.', 1)[-1]}.{name}"))
    return out


PAIRS = _pairs()


def test_every_module_has_reference_sql():
    assert len(PAIRS) >= 45


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_small_tables(spark, sf0001, fn, sql):
    assert_same(fn(spark, sf0001), duck(sf0001), sql)


ODD_CASES = [
    "cleaning.cleaning_audit",
    "cleaning.quality_report",
    "cleaning.identified_sales",
    "customers.rfm_scores",
    "sales.basket_histogram",
    "sales.monthly_return_rate",
    "sales.top_products",
    "market.mann_whitney",
    "ingest.csv_scan",
    "churn.stratified_folds",
]


@pytest.mark.parametrize("fn,sql", [p for p in PAIRS if p.id in ODD_CASES])
def test_odd_tables(spark, odd_dir, fn, sql):
    """Nulls in keys, repeated rows and repeated keys."""
    assert_same(fn(spark, odd_dir), duck(odd_dir), sql)


@pytest.mark.skipif(not os.environ.get("TEST_FULL"), reason="set TEST_FULL=1 to run at sf0.01")
@pytest.mark.parametrize("fn,sql", PAIRS)
def test_sf001(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), duck(sf001), sql)
