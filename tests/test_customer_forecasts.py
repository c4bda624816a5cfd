"""Lifetime value and churn forecasts on made-up purchase histories."""

import datetime as dt
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillroll.operators import churn, churn_forecast, lifetime


def test_history_likelihoods_add_up_and_match_their_definition():
    a, b, c, d = 1.3, 2.1, 0.8, 3.0
    model = lifetime.PurchaseModel(a, b, c, d, 5)
    histories = {}
    for bought in product((0, 1), repeat=5):
        key = sum(bought), max((i + 1 for i, x in enumerate(bought) if x), default=0)
        histories[key] = histories.get(key, 0) + 1
    x, last = np.array(list(histories)).T
    found = model.likelihood(np.full(len(x), 5), x, last)
    # Every sequence of months has some history, so the chances of all add up to one.
    assert found @ list(histories.values()) == pytest.approx(1, rel=1e-12)
    # One history by integration over both chances.
    p = (np.arange(2000) + 0.5) / 2000
    weigh = lambda s, t: (w := p ** (s - 1) * (1 - p) ** (t - 1)) / w.sum()
    buys, leaves = weigh(a, b)[:, None], weigh(c, d)
    chance = p[:, None] ** 2 * (1 - p[:, None]) * (1 - p) ** 3  # bought in months 1 and 3
    rest = (1 - p[:, None]) ** 2 * (1 - p) ** 2 + p + (1 - p[:, None]) * (1 - p) * p
    direct = (buys * leaves * chance * rest).sum()
    assert model.likelihood(np.array([5]), np.array([2]), np.array([3]))[0] == pytest.approx(direct, rel=2e-2)


def test_fit_finds_planted_parameters():
    draw = np.random.default_rng(2)
    n = 40_000
    buys, leaves = draw.beta(2, 4, n), draw.beta(1, 8, n)
    lifetime_months = draw.geometric(leaves) - 1
    bought = (draw.random((n, 24)) < buys[:, None]) & (np.arange(24) < lifetime_months[:, None])
    last = np.where(bought.any(1), 24 - bought[:, ::-1].argmax(1), 0)
    table = pd.DataFrame({"months_observed": 24, "repeat_months": bought.sum(1), "last_repeat": last})
    found = lifetime.fit_purchases(table.value_counts().rename("customers").reset_index())
    a, b, c, d = found
    assert a / (a + b) == pytest.approx(1 / 3, abs=0.02) and c / (c + d) == pytest.approx(1 / 9, abs=0.02)


@pytest.fixture(scope="module")
def sales(spark):
    """Loyal customers buy every two weeks; others stop at a day that their id gives."""
    rows = []
    for customer in range(240):
        stop = 720 if customer % 2 else 40 + customer * 3
        for day in range(customer % 14, stop, 14):
            rows.append((customer, dt.datetime(2022, 1, 1, 9) + dt.timedelta(days=day), 10.0))
    lines = spark.createDataFrame(rows, "customer_id long, invoice_ts timestamp_ntz, revenue double")
    return lines.select("customer_id", "invoice_ts", F.col("revenue").cast("decimal(38,4)").alias("line_revenue")).cache()


def test_lifetime_values_keep_their_laws(sales):
    found = lifetime.lifetime_value(sales).toPandas()
    assert len(found) == 240 and found["p_alive"].between(0, 1).all()
    assert (found["expected_months"] <= 3 * found["p_alive"] + 1e-12).all()
    assert (found.groupby(lifetime.HISTORY)[["p_alive", "expected_months"]].nunique() == 1).all().all()
    loyal = found["customer_id"] % 2 == 1
    assert found["p_alive"][loyal].min() > found["p_alive"][~loyal & (found["customer_id"] < 150)].max()
    assert lifetime.lifetime_value(sales.limit(0)).isEmpty()


def test_churn_forecast_finds_who_stopped(sales):
    rows = churn_forecast.churn_forecast(sales, trees=20).cache()
    test = rows.where("churned IS NOT NULL")
    assert test.select("as_of").distinct().count() == 1 and rows.count() == 2 * test.count() == 480
    assert churn.auc_value(test, score="churn_probability") > 0.9


def test_behaviour_reads_only_what_came_before(sales):
    cut = dt.datetime(2023, 1, 1, 12)
    days = sales.select("customer_id", F.col("invoice_ts").alias("first"), F.col("invoice_ts").alias("last"), F.col("line_revenue").cast("double").alias("revenue"))
    before = days.where(F.col("last") < F.lit(str(cut)).cast("timestamp_ntz"))
    period = dt.timedelta(days=90)
    a, b = (sorted(map(tuple, churn_forecast.behaviour(d, cut, period).drop("churned").collect())) for d in (days, before))
    assert a == b
