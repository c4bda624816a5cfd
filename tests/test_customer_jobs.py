"""Return matching, campaign lift, cohorts, demand and win-back emails on small tables."""

import datetime as dt
import random

import numpy as np
import pytest

from tillroll.operators.campaign import campaign_lift, campaign_metrics
from tillroll.operators.cohorts import cohort_retention
from tillroll.operators.demand import demand_forecast
from tillroll.operators.returned import match_returns
from tillroll.schema import STORED_LINE_SCHEMA
from tillroll.streaming.winback import read_winback_emails, start_winback_emails

START = dt.datetime(2024, 1, 1)
MOVES = "customer_id long, stock_code string, invoice_ts timestamp_ntz, quantity long"


def day(n):
    return START + dt.timedelta(days=n)


def test_returns_take_the_latest_purchase_with_units_left(spark):
    bought = spark.createDataFrame([(1, "A", day(1), 5), (1, "A", day(2), 3), (None, "A", day(1), 9)], MOVES)
    back = spark.createDataFrame([(1, "A", day(3), -4), (1, "A", day(4), -6), (None, "A", day(5), -1), (1, "B", day(5), 0)], MOVES)
    found = {(r["returned_at"], r["bought_at"]): r["units"] for r in match_returns(bought, back).collect()}
    assert found == {(day(3), day(2)): 3, (day(3), day(1)): 1, (day(4), day(1)): 4, (day(4), None): 2}
    assert match_returns(bought.limit(0), back.limit(0)).isEmpty()


def test_returns_equal_single_units(spark):
    draw = random.Random(2)
    rows = [(draw.randint(1, 3), draw.choice("AB"), day(draw.randint(0, 40)), draw.randint(1, 6), draw.random() < 0.4) for _ in range(400)]
    left, want = {}, {}
    for customer, code, at, n, back in sorted(rows, key=lambda r: (r[2], r[4])):
        units = left.setdefault((customer, code), [])
        for _ in range(n):
            if not back:
                units.append(at)
                continue
            key = (customer, code, at, units.pop() if units else None)
            want[key] = want.get(key, 0) + 1
    bought, back = (spark.createDataFrame([r[:4] for r in rows if r[4] == b], MOVES) for b in (False, True))
    assert {tuple(r)[:4]: r["units"] for r in match_returns(bought, back).collect()} == want


def _lines(spark, rows):
    return spark.createDataFrame(rows, "customer_id long, invoice_ts timestamp_ntz, line_revenue double").selectExpr(
        "customer_id", "invoice_ts", "CAST(line_revenue AS DECIMAL(38,4)) AS line_revenue"
    )


def test_campaign_lift_finds_a_planted_effect(spark):
    draw = np.random.default_rng(3)
    usual = draw.gamma(4, 50, 400)
    rows = [(c, day(10), float(usual[c])) for c in range(400)]
    rows += [(c, day(100), float(usual[c] + draw.normal(0, 5) + 20 * (c % 2))) for c in range(400)]
    audience = spark.createDataFrame([(c, "small" if c == 0 else "rest", c % 2 == 1) for c in range(401)],
                                     "customer_id long, segment string, treated boolean")
    start = spark.createDataFrame([(day(90),)], "start timestamp_ntz")
    found = {(r["segment"], r["metric"]): r for r in campaign_lift(campaign_metrics(_lines(spark, rows), audience, start)).collect()}
    everyone = found["All", "revenue"]
    assert (everyone["treated"], everyone["control"]) == (200, 201)
    assert everyone["lower"] < 20 < everyone["upper"] and everyone["upper"] - everyone["lower"] < 6
    assert found["small", "revenue"]["lift"] is None and len(found) == 6


def test_cohorts_add_up_and_keep_empty_months(spark):
    rows = [(1, day(0), 10.0), (2, day(5), 20.0), (1, day(70), 5.0), (3, day(100), 1.0), (3, day(100), 1.0)]
    found = [tuple(r) for r in cohort_retention(_lines(spark, rows)).orderBy("cohort", "month").collect()]
    months = [dt.date(2024, m, 1) for m in (1, 2, 3, 4)]
    assert [(c, m, n, a, r, float(v), s) for c, m, n, a, r, v, s in found] == [
        (months[0], months[0], 2, 2, 1.0, 30.0, 15.0), (months[0], months[1], 2, 0, 0.0, 0.0, 15.0),
        (months[0], months[2], 2, 1, 0.5, 5.0, 17.5), (months[0], months[3], 2, 0, 0.0, 0.0, 17.5),
        (months[3], months[3], 1, 1, 1.0, 2.0, 2.0),
    ]
    assert cohort_retention(_lines(spark, [])).isEmpty()


def _months(n):
    return [dt.date(2022 + m // 12, m % 12 + 1, 1) for m in range(n)]


def test_demand_follows_level_and_season(spark):
    draw = np.random.default_rng(7)
    months = _months(36)
    rows = [(f"P{p}", ds, int(draw.poisson((5 + p) * (3 if ds.month >= 10 else 1)))) for p in range(80) for ds in months]
    units = spark.createDataFrame(rows + [("NEW", months[-1], 4)], "stock_code string, ds date, units long")
    found = demand_forecast(units, months[-3:], months[-1]).collect()
    tested = [r for r in found if r["split"] == "test"]
    assert len(tested) == 240 and len(found) == 240 + 243
    assert all(0 <= r["forecast"] <= r["stock_level"] for r in found)
    assert np.mean([abs(np.log1p(r["forecast"]) - np.log1p(r["units"])) for r in tested]) < 0.2
    assert 0.85 <= np.mean([r["units"] <= r["stock_level"] for r in tested]) <= 0.99


def test_demand_with_little_to_learn_from(spark):
    schema = "stock_code string, ds date, units long"
    single = demand_forecast(spark.createDataFrame([("A", dt.date(2024, 1, 1), 7)], schema), [], dt.date(2024, 1, 1)).collect()
    assert [round(r["forecast"], 9) for r in single] == [7] * 3 and all(r["stock_level"] > 7 for r in single)
    assert demand_forecast(spark.createDataFrame([], schema), [], None).isEmpty()


@pytest.mark.parametrize("files_per_batch", [1, 5])
def test_winback_emails_however_arrivals_are_cut(spark, tmp_path, files_per_batch):
    def line(customer, bought, arrived, quantity=1):
        return ("1", "A", None, quantity, day(bought), 1, customer, None, day(arrived))

    batches = [
        [line(1, 0, 0), line(1, 0, 0), line(3, 0, 0), line(None, 0, 0)],
        # The first arrives as an email falls due, and stops it; the second comes too late.
        [line(4, 0, 45)], [line(3, 30, 45)], [line(4, 40, 46), line(2, 0, 46)],
        [line(9, 75, 75, quantity=0)],
    ]
    root = str(tmp_path)
    for i, rows in enumerate(batches):
        rows = spark.createDataFrame([(*r[:5], None, *r[6:]) for r in rows], STORED_LINE_SCHEMA).selectExpr(
            *[c if c != "unit_price" else "CAST(1 AS DECIMAL(18,4)) AS unit_price" for c in STORED_LINE_SCHEMA.names])
        rows.coalesce(1).write.parquet(f"{root}/landing/part={i}")
        if files_per_batch == 1:
            # Each run goes on from where the one before stopped.
            start_winback_emails(spark, f"{root}/landing", f"{root}/result", f"{root}/progress").awaitTermination()
    start_winback_emails(spark, f"{root}/landing", f"{root}/result", f"{root}/progress",
                         files_per_batch=files_per_batch).awaitTermination()
    found = sorted((r["customer_id"], (r["last_purchase"] - START).days, r["idle_days"])
                   for r in read_winback_emails(spark, f"{root}/result").collect())
    assert found == [(1, 0, 45), (1, 0, 75), (2, 0, 75), (3, 30, 45), (4, 0, 45)]
