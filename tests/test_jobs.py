"""The whole run against the single queries, and approximate figures against exact ones."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tillroll.operators import churn
from tillroll.plans import churn as churn_plans
from tillroll.plans import cleaning, jobs, market, sales


@pytest.fixture(scope="module")
def run(spark, sf0001):
    done = jobs.AnalyticsRun(spark, sf0001)
    done.clean()
    done.summary()
    return done


@pytest.fixture(scope="module")
def figures(run):
    return {(r["section"], r["metric"]): r["text"] if r["value"] is None else r["value"] for r in run.summary().collect()}


def test_summary_repeats_the_named_queries(spark, sf0001, figures):
    kpis = sales.revenue_kpis(spark, sf0001).first()
    stats = sales.basket_stats(spark, sf0001).first()
    rates = sales.return_rate_kpis(spark, sf0001).first()
    test = market.mann_whitney(spark, sf0001).first()
    assert figures["revenue", "total_revenue"] == float(kpis["total_revenue"])
    assert figures["revenue", "peak_month"] == str(kpis["peak_month"])
    assert figures["revenue", "yoy_growth_pct"] == sales.yoy_growth(spark, sf0001).first()["growth_pct"]
    assert figures["baskets", "baskets"] == stats["baskets"] and figures["baskets", "median_value"] == stats["median_value"]
    assert figures["returns", "mean_return_rate"] == rates["mean_return_rate"]
    assert figures["products", "pareto_cutoff"] == sales.pareto_cutoff(spark, sf0001).first()["cutoff"]
    assert figures["market", "statistic"] == test["statistic"] and figures["market", "conclusion"] == test["conclusion"]
    # The classifier sees the recency that defines its label.
    assert figures["churn", "test_auc"] > 0.95 and figures["churn", "cv_auc_mean"] > 0.95


def test_segments_hold_every_customer_and_all_revenue(spark, sf0001, run, figures):
    customers = run.table("customer_features").count()
    share = run.table("segment_share")
    assert share.agg(F.sum("customers")).first()[0] == customers == run.table("segmented_customers").count()
    assert share.agg(F.sum("revenue_pct")).first()[0] == pytest.approx(100)
    assert figures["segments", "segments"] == share.count() == run.table("segment_profiles").count()
    sweep = run.table("k_sweep").orderBy("k").collect()
    assert [r["k"] for r in sweep] == [2, 3, 4, 5, 6, 7] and sum(r["chosen"] for r in sweep) == 1
    assert all(a["inertia"] > b["inertia"] for a, b in zip(sweep, sweep[1:]))


def test_the_run_stores_the_same_sales_and_audit(spark, sf0001, run):
    audit = run.table("cleaning_audit").first()
    assert audit == cleaning.cleaning_audit(spark, sf0001).first()
    assert run.table("sales").where("customer_id IS NOT NULL").count() == audit["identified_rows"]
    assert run.table("returns").count() == audit["return_rows"]


def test_the_profile_reads_the_lines_once(spark, sf0001):
    plan = cleaning.quality_report(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == 1


def test_churn_features_are_built_once_for_split_and_fit(spark, sf0001):
    features, _ = churn_plans._split_features(spark, sf0001)
    assert "Join" not in features._jdf.queryExecution().optimizedPlan().toString()


def test_cross_validation_finds_a_planted_signal(spark):
    draw = np.random.default_rng(3)
    rows = [(i, float(x), float(draw.normal()), int(x + draw.normal(0, 0.3) > 0)) for i, x in enumerate(draw.normal(size=400))]
    data = spark.createDataFrame(rows, "customer_id long, signal double, noise double, churned int")
    folds = churn.stratified_folds(data)
    found = {c: churn.cross_validated_auc(data, folds, [c], trees=10).first() for c in ("signal", "noise")}
    assert found["signal"]["folds"] == 5 and found["signal"]["cv_auc_mean"] > 0.9
    assert 0.35 < found["noise"]["cv_auc_mean"] < 0.65


def test_approximate_basket_quantiles_keep_their_rank_error(spark, sf001):
    baskets = market.market_baskets(spark, sf001).toPandas()
    for row in market.approx_basket_quantiles(spark, sf001).collect():
        values = np.sort(baskets["basket_value"][baskets["country"] == row["country"]].astype(float))
        assert row["baskets"] == len(values)
        for name, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9), ("p99", 0.99)):
            low, high = np.searchsorted(values, row[name], "left"), np.searchsorted(values, row[name], "right")
            slack = 1 + len(values) / 10_000
            assert low - slack <= p * len(values) <= high + slack


def test_approximate_customers_are_near_the_exact_number(spark, sf001):
    lines = cleaning.cleaned(spark, sf001).identified.where("country IS NOT NULL")
    exact = lines.groupBy(F.trunc("invoice_ts", "month").alias("m"), "country").agg(F.count_distinct("customer_id").alias("n"))
    found = sales.approx_monthly_customers(spark, sf001)
    total = found.agg(F.sum("active_customers")).first()[0]
    assert found.count() == exact.count() and total == pytest.approx(exact.agg(F.sum("n")).first()[0], rel=0.05)
