"""Small hand-checked cases for cleaning, RFM, scores, naming, silhouette,
forecast errors and the rank test."""

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.operators import cleaning, rfm, sales, segmentation
from tillroll.operators import churn
from tillroll.schema import STORED_LINE_SCHEMA


def ts(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M")


# Made-up invoice lines covering a repeat, a tied description mode, a capped
# price, a guest, returns, a zero quantity, a code without descriptions and a
# zero price.
GOLDEN = [
    ("1001", "A", "MUG", 2, "2010-01-04 09:00", "2.00", 1, "UK"),
    ("1001", "A", "MUG", 2, "2010-01-04 09:00", "2.00", 1, "UK"),
    ("1001", "B", "BAG", 1, "2010-01-04 09:00", "3.00", 1, "UK"),
    ("1002", "A", None, 4, "2010-01-20 18:00", "2.50", 2, "FR"),
    ("1003", "A", "CUP", 1, "2010-03-01 10:00", "100.00", 1, "UK"),
    ("1004", "B", "BAG", 5, "2010-03-02 12:00", "3.00", None, "UK"),
    ("C1005", "B", "BAG", -1, "2010-03-03 11:00", "3.00", 1, "UK"),
    ("1006", "B", "BAG", 0, "2010-03-04 11:00", "3.00", 3, "UK"),
    ("1007", "Z", None, 3, "2011-01-10 09:30", "4.00", 3, "UK"),
    ("1008", "A", "MUG", 1, "2011-01-10 15:00", "0.00", 3, "UK"),
    ("C1009", "A", "MUG", -2, "2010-02-10 14:00", "2.00", 2, "FR"),
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [
        (inv, code, desc, q, ts(t), Decimal(p), cid, country, ts(t))
        for inv, code, desc, q, t, p, cid, country in GOLDEN
    ]
    return spark.createDataFrame(rows, STORED_LINE_SCHEMA)


def test_cleaning_counts(golden):
    t = cleaning.clean(golden)
    assert t.distinct.count() == 10
    assert t.returns.count() == 2
    assert t.sales.count() == 6
    assert t.identified.count() == 5
    fence = t.fence.first()
    assert float(fence["price_cap"]) == 9.375
    filled = {r["invoice_no"]: r["description"] for r in t.sales.collect()}
    assert filled["1002"] == "CUP"
    assert filled["1007"] is None


def test_monthly_revenue_and_rolling(golden):
    ident = cleaning.clean(golden).identified
    monthly = sales.monthly_revenue(ident)
    got = {r["month"].isoformat(): float(r["revenue"]) for r in monthly.collect()}
    assert got == {"2010-01-01": 17.0, "2010-03-01": 9.375, "2011-01-01": 12.0}
    roll = [r["rolling_mean"] for r in sales.rolling_revenue(monthly).orderBy("month").collect()]
    assert roll == pytest.approx([17.0, 13.1875, 12.791667], abs=1e-6)


def test_pareto_baskets_and_returns(golden):
    t = cleaning.clean(golden)
    top = sales.top_products(t.identified)
    pareto = sales.pareto_products(top, t.identified).orderBy("rank").collect()
    assert [r["description"] for r in pareto] == ["CUP", "MUG", "BAG"]
    assert [round(r["cum_pct"], 4) for r in pareto] == [50.4886, 60.9121, 68.7296]
    stats = sales.basket_stats(sales.invoice_baskets(t.identified)).first()
    assert stats["median_value"] == pytest.approx(9.6875)
    assert stats["mean_value"] == pytest.approx(9.59375)
    rates = sales.monthly_return_rate(t.returns, t.identified).collect()
    assert [(r["month"].isoformat(), round(r["return_rate"], 6)) for r in rates] == [("2010-03-01", 32.0)]


def test_rfm_and_tenure(golden):
    ident = cleaning.clean(golden).identified
    got = {
        r["customer_id"]: (r["recency"], r["frequency"], float(r["monetary"]), r["tenure_days"])
        for r in rfm.customer_tenure(ident).collect()
    }
    assert got == {1: (315, 2, 16.375, 372), 2: (355, 1, 10.0, 355), 3: (1, 1, 12.0, 1)}


def test_recency_is_elapsed_days(spark):
    df = spark.createDataFrame(
        [(1, ts("2011-01-01 18:00"))], "customer_id long, last timestamp_ntz"
    ).withColumn("snap", F.lit(ts("2011-01-03 09:00")).cast("timestamp_ntz"))
    from tillroll.functions.stats import whole_days

    assert df.select(whole_days(F.col("last"), F.col("snap"))).first()[0] == 1


def test_recency_score_edges(spark):
    values = [1, 2, 2, 2, 5, 8, 13, 21, 34, 55]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "customer_id long, recency long")
    got = [r["r_score"] for r in rfm.recency_score(df).orderBy("customer_id").collect()]
    assert got == [5, 5, 5, 5, 3, 3, 2, 2, 1, 1]


def test_rank_scores_split_ties_by_id(spark):
    df = spark.createDataFrame(
        [(i, 3, Decimal("1.0")) for i in range(1, 8)], "customer_id long, frequency long, monetary decimal(38,4)"
    )
    got = [r["f_score"] for r in rfm.frequency_monetary_scores(df).orderBy("customer_id").collect()]
    assert got == [1, 1, 2, 3, 4, 5, 5]


def test_churn_threshold_is_strict(spark):
    df = spark.createDataFrame([(1, 90), (2, 91)], "customer_id long, recency long")
    got = {r["customer_id"]: r["churned"] for r in churn.churn_labels(df).collect()}
    assert got == {1: 0, 2: 1}


def test_silhouette_on_a_line(spark):
    pts = spark.createDataFrame(
        [(1, 0, 0.0), (2, 0, 1.0), (3, 1, 4.0), (4, 1, 6.0)], "customer_id long, cluster int, x double"
    )
    got = segmentation.silhouette(pts, features=["x"]).first()
    assert got["clusters"] == 2
    assert got["silhouette"] == pytest.approx(0.653734, abs=1e-6)


def _profiles(spark, rows):
    return spark.createDataFrame(
        [(i, 10, float(r), float(f), float(m)) for i, (r, f, m) in enumerate(rows)],
        "cluster int, customers long, mean_recency double, mean_frequency double, mean_monetary double",
    )


def test_segment_names(spark):
    labels = segmentation.segment_labels(_profiles(spark, [(10, 5, 500), (20, 6, 900), (300, 1, 50)]))
    got = {r["cluster"]: r["segment"] for r in labels.collect()}
    assert got == {0: "Loyal Customers", 1: "Champions", 2: "Potential Loyalists"}
    tied = segmentation.segment_labels(_profiles(spark, [(10, 1, 100), (20, 2, 100), (30, 3, 100)]))
    assert {r["segment"] for r in tied.collect()} == {"Loyal Customers"}


def test_erfc_matches_math(spark):
    from tillroll.functions.stats import erfc

    xs = [0.0, 0.3, 1.0, 2.2, 4.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(erfc(F.col("x"))).collect()]
    assert got == pytest.approx([math.erfc(x) for x in xs], rel=1e-12)


def test_checks_pass_and_strict_mode_fails(golden):
    ident = cleaning.clean(golden).identified
    row = rfm.rfm_checks(ident).first()
    assert row["passed"] and row["customers"] == 3 and row["late_customers"] == 0
    early = dt.datetime(2011, 1, 10, 9, 0)  # before customer 3's last purchase at 09:30
    late = rfm.rfm_checks(ident, snapshot=early).first()
    assert late["late_customers"] == 1 and not late["passed"]
    with pytest.raises(ValueError):
        rfm.rfm_checks(ident, snapshot=early, strict=True)
