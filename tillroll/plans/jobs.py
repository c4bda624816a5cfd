"""Whole jobs: cleaning, sales analysis, customer features, segmentation,
modelling, the stored summary and the full run from raw lines.

A job writes each of its tables to an output folder (by default a new folder
below the session's shared checkpoint folder) and reads later stages from the
written tables. That cuts lineage between stages, so a lost executor costs one
stage rather than the whole chain, and each shuffle-heavy table (distinct lines,
identified sales, customer features) is computed once.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import session
from tillroll.functions.stats import round_half_away
from tillroll.operators import anomaly
from tillroll.operators import churn as churn_ops
from tillroll.operators import cleaning as clean_ops
from tillroll.operators import forecast as fc_ops
from tillroll.operators import market as market_ops
from tillroll.operators import rfm as rfm_ops
from tillroll.operators import sales as sales_ops
from tillroll.operators import series as series_ops
from tillroll.plans import cleaning
from tillroll.plans.segments import segment_customers
from tillroll.sources import tables, text

SUMMARY_COLUMNS = ["section", "metric", "value", "text"]


def metric_rows(one_row: DataFrame, section: str, metrics: dict[str, Column]) -> DataFrame:
    """Unfold named expressions over a one-row table into (section, metric,
    value, text) rows. Numbers go to ``value``, text to ``text``."""
    # Keep numbers and text apart without casting one to the other.
    numeric, textual = [], []
    for name, expr in metrics.items():
        dtype = one_row.select(expr.alias("_x")).schema["_x"].dataType.simpleString()
        target = textual if dtype in ("string", "date", "timestamp", "timestamp_ntz", "boolean") else numeric
        target.append((name, expr))
    parts = []
    if numeric:
        parts.append(
            one_row.select(
                F.inline(
                    F.array(
                        *[
                            F.struct(
                                F.lit(section).alias("section"),
                                F.lit(n).alias("metric"),
                                e.cast("double").alias("value"),
                                F.lit(None).cast("string").alias("text"),
                            )
                            for n, e in numeric
                        ]
                    )
                )
            )
        )
    if textual:
        parts.append(
            one_row.select(
                F.inline(
                    F.array(
                        *[
                            F.struct(
                                F.lit(section).alias("section"),
                                F.lit(n).alias("metric"),
                                F.lit(None).cast("double").alias("value"),
                                e.cast("string").alias("text"),
                            )
                            for n, e in textual
                        ]
                    )
                )
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class AnalyticsRun:
    """One run of the analytics over a folder of stored tables.

    Stages are methods; each stores its tables under ``out_dir`` and keeps
    the stored versions for the next stage.
    """

    spark: SparkSession
    data_dir: str
    out_dir: str | None = None
    home: str = market_ops.HOME_MARKET
    stored: dict[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self) -> None:
        session.prepare(self.spark)
        if self.out_dir is None:
            self.out_dir = session.fresh_shared_path(self.spark, "analytics-run")

    def store(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.out_dir}/{name}"
        df.write.mode("errorifexists").parquet(path)
        table = self.spark.read.parquet(path)
        self.stored[name] = table
        return table

    def table(self, name: str) -> DataFrame:
        return self.stored[name]

    # ------------------------------------------------------------ cleaning

    def identified(self) -> DataFrame:
        """Stores returns and sales as repeat removal, split, filters, cap, fill, flag
        and revenue leave them, and returns the sales of known customers.

        Lines that an earlier query of the application has cleaned are not cleaned again."""
        if "identified_sales" not in self.stored:
            cleaned = cleaning.cleaned(self.spark, self.data_dir)
            self.store("returns", cleaned.returns)
            self.stored["identified_sales"] = clean_ops.identified_sales(self.store("sales", cleaned.sales))
        return self.stored["identified_sales"]

    def clean(self) -> DataFrame:
        """The whole cleaning job: the raw profile, the cleaned tables, the
        identified sales also as CSV, and the audit row; returns the sales.

        As text the sales take several times their size as a table, so these files are compressed."""
        if "cleaning_audit" in self.stored:
            return self.stored["sales"]
        lines = tables.invoice_lines(self.spark, self.data_dir)
        self.store("quality_report", clean_ops.quality_report(lines))
        text.write_lines_csv(self.identified(), f"{self.out_dir}/identified_sales_csv", compression="gzip")
        cleaned = cleaning.cleaned(self.spark, self.data_dir)
        self.store("cleaning_audit", clean_ops.cleaning_audit(lines, tables=cleaned))
        return self.stored["sales"]

    # ------------------------------------------------------------ sales analysis

    def sales_overview(self) -> DataFrame:
        """Monthly revenue and KPIs, growth, baskets, histograms, heat grid,
        return rates, products, Pareto and countries; returns the KPI rows."""
        if "sales_kpis" in self.stored:
            return self.stored["sales_kpis"]
        ident = self.identified()
        monthly = self.store("monthly_revenue", sales_ops.monthly_revenue(ident))
        kpis = self.store("revenue_kpis", sales_ops.revenue_kpis(monthly))
        self.store("rolling_revenue", sales_ops.rolling_revenue(monthly))
        yoy = self.store("yoy_growth", sales_ops.yoy_growth(ident))
        baskets = self.store("invoice_baskets", sales_ops.invoice_baskets(ident))
        stats = self.store("basket_stats", sales_ops.basket_stats(baskets))
        self.store("basket_histogram", sales_ops.basket_histogram(baskets))
        self.store("weekday_hour_pivot", sales_ops.weekday_hour_pivot(ident))
        rates = self.store("monthly_return_rate", sales_ops.monthly_return_rate(self.table("returns"), ident))
        rate_kpis = self.store("return_rate_kpis", sales_ops.return_rate_kpis(rates))
        top = self.store("top_products", sales_ops.top_products(ident))
        pareto = self.store("pareto_products", sales_ops.pareto_products(top, ident))
        cutoff = self.store("pareto_cutoff", sales_ops.pareto_cutoff(pareto))
        self.store("top_countries", sales_ops.top_countries(ident))
        rows = (
            metric_rows(kpis, "revenue", {
                "total_revenue": F.col("total_revenue"),
                "mean_monthly_revenue": F.col("mean_monthly_revenue"),
                "peak_revenue": F.col("peak_revenue"),
                "peak_month": F.col("peak_month"),
            })
            .unionByName(metric_rows(yoy, "revenue", {"yoy_growth_pct": F.col("growth_pct")}))
            .unionByName(metric_rows(stats, "baskets", {
                "baskets": F.col("baskets"),
                "median_value": F.col("median_value"),
                "mean_value": F.col("mean_value"),
                "median_items": F.col("median_items"),
            }))
            .unionByName(metric_rows(rate_kpis, "returns", {
                "mean_return_rate": F.col("mean_return_rate"),
                "max_return_rate": F.col("max_return_rate"),
            }))
            .unionByName(metric_rows(cutoff, "products", {"pareto_cutoff": F.col("cutoff")}))
        )
        return self.store("sales_kpis", rows)

    # ------------------------------------------------------------ customer features

    def customer_features(self) -> DataFrame:
        """One row per customer (RFM, tenure, scores, logs), with the monthly
        and daily series written beside it."""
        if "customer_features" in self.stored:
            return self.stored["customer_features"]
        ident = self.identified()
        feats = self.store("customer_features", rfm_ops.customer_features(ident))
        self.store("monthly_features", series_ops.monthly_features(ident))
        self.store("daily_revenue", series_ops.daily_revenue(ident))
        return feats

    # ------------------------------------------------------------ segmentation

    def segmentation(self, **params) -> DataFrame:
        """Sweep k, fit k-means, name segments; returns the segment shares."""
        if "segment_share" in self.stored:
            return self.stored["segment_share"]
        feats = self.customer_features()
        seg = segment_customers(feats, tables.action_playbook(self.spark, self.data_dir), **params)
        self.store("k_sweep", seg.sweep)
        self.store("segmented_customers", seg.customers)
        self.store("segment_profiles", seg.profiles)
        self.store("segment_points", seg.points)
        self.store("segment_actions", seg.actions)
        return self.store("segment_share", seg.share)

    # ------------------------------------------------------------ modelling

    def forecast(self) -> DataFrame:
        """Backtest and refit of monthly revenue; returns their headline rows."""
        spine = series_ops.monthly_spine(self.table("monthly_features").select("ds", "y"))
        fits = self.store("sarima", fc_ops.sarima_per_key(spine))
        errors = self.store("forecast_errors", fc_ops.forecast_errors(fits.where(F.col("kind") == "backtest")))
        ahead = fits.where(F.col("kind") == "forecast").agg(
            F.sum("yhat").alias("next_3_months"), F.max("status").alias("status")
        )
        return metric_rows(errors, "forecast", {c: F.col(c) for c in ("test_months", "rmse", "mae", "mape")}).unionByName(
            metric_rows(ahead, "forecast", {"next_3_months_revenue": F.col("next_3_months"), "status": F.col("status")})
        )

    def anomalies(self) -> DataFrame:
        """Days of unusual revenue; returns their number."""
        parts = self.store("stl", anomaly.stl_decompose(series_ops.daily_spine(self.table("daily_revenue"))))
        found = self.store("revenue_anomalies", anomaly.revenue_anomalies(parts))
        return metric_rows(found.agg(F.count(F.lit(1)).alias("n")), "anomalies", {"anomalous_days": F.col("n")})

    def churn(self) -> DataFrame:
        """The churn classifier, its scores and its accuracy, the cross-validated one
        measured at the same time; returns their headline rows."""
        feats = self.customer_features()
        labels = churn_ops.churn_labels(feats.select("customer_id", "recency"))
        cf = self.store("churn_features", churn_ops.churn_features(feats, labels))
        with_split = session.stored(cf.join(churn_ops.ordered_split(cf), "customer_id"), "churn-split")
        train = with_split.where(F.col("split") == "train").drop("split")
        test = with_split.where(F.col("split") == "test").drop("split")
        model, cv = session.side_by_side([
            lambda: churn_ops.train_churn_model(train),
            lambda: self.store("churn_cv_auc", churn_ops.cross_validated_auc(train, churn_ops.stratified_folds(train))),
        ])
        scores = self.store(
            "churn_scores",
            model.score(cf).select("customer_id", "churned", round_half_away("churn_probability", 4).alias("churn_probability")),
        )
        self.store("churn_score_summary", scores.agg(F.avg("churn_probability").alias("mean_probability")))
        test_scored = model.score(test).withColumn("prediction", (F.col("churn_probability") > 0.5).cast("int"))
        auc = self.store("roc_auc", churn_ops.roc_auc(test_scored, score="churn_probability"))
        self.store("classification_report", churn_ops.classification_report(test_scored))
        importance = self.store("feature_importance", churn_ops.feature_importance(model))
        top_feature = importance.where(F.col("rank") == 1).select(F.col("feature").alias("top_feature"))
        return (
            metric_rows(labels.agg(F.avg("churned").alias("r")), "churn", {"churn_rate": F.col("r")})
            .unionByName(metric_rows(auc, "churn", {"test_auc": F.col("auc")}))
            .unionByName(metric_rows(cv, "churn", {c: F.col(c) for c in ("cv_auc_mean", "cv_auc_std")}))
            .unionByName(metric_rows(top_feature, "churn", {"top_feature": F.col("top_feature")}))
        )

    def market_test(self) -> DataFrame:
        """Baskets of the home market against all others; returns the test's rows."""
        baskets = market_ops.market_baskets(self.identified(), self.home)
        row = self.store("mann_whitney", market_ops.mann_whitney(baskets))
        self.store("market_distribution", market_ops.market_distribution(baskets))
        names = ("statistic", "p_value", "conclusion", "home_median", "intl_median", "effect_size")
        return metric_rows(row, "market", {c: F.col(c) for c in names})

    def modelling(self) -> DataFrame:
        """Forecast, anomalous days, churn model and market test, side by side;
        returns their headline rows."""
        if "modelling_kpis" in self.stored:
            return self.stored["modelling_kpis"]
        self.customer_features()
        parts = session.side_by_side([self.forecast, self.anomalies, self.churn, self.market_test])
        return self.store("modelling_kpis", reduce(DataFrame.unionByName, parts))

    # ------------------------------------------------------------ summary

    def summary(self) -> DataFrame:
        """Headline figures of every stage as one stored table."""
        if "executive_summary" in self.stored:
            return self.stored["executive_summary"]
        self.customer_features()
        overview, share, modelling = session.side_by_side([self.sales_overview, self.segmentation, self.modelling])
        seg_rows = metric_rows(
            share.agg(F.count(F.lit(1)).alias("segments")), "segments", {"segments": F.col("segments")}
        ).unionByName(
            share.select(
                F.lit("segments").alias("section"),
                F.concat(F.col("segment"), F.lit(" revenue_pct")).alias("metric"),
                F.col("revenue_pct").alias("value"),
                F.lit(None).cast("string").alias("text"),
            )
        )
        rows = overview.unionByName(seg_rows).unionByName(modelling)
        return self.store("executive_summary", rows.select(*SUMMARY_COLUMNS))


def clean_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole cleaning job; returns the stored sales table."""
    return AnalyticsRun(spark, data_dir).clean()


def sales_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole sales-analysis job; returns its headline rows."""
    return AnalyticsRun(spark, data_dir).sales_overview()


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole customer feature job; returns one row per customer."""
    return AnalyticsRun(spark, data_dir).customer_features()


def forecasting_and_modelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast, anomalies, churn and market test; returns headline rows."""
    return AnalyticsRun(spark, data_dir).modelling()


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table of headline figures of a full run."""
    return AnalyticsRun(spark, data_dir).summary()


def full_analytics_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry point from raw invoice lines to every stored table; returns the
    summary."""
    run = AnalyticsRun(spark, data_dir)
    run.clean()
    return run.summary()
