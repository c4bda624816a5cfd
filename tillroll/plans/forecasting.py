"""Forecasting and anomaly queries: holdout split, seasonal ARIMA backtest and
forecast, robust STL decomposition and anomalous days, for the whole business
and per country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import anomaly, demand
from tillroll.operators import forecast as ops
from tillroll.operators import series
from tillroll.plans.cleaning import cleaned
from tillroll.plans.ingest import folder_tag
from tillroll.plans.series import MONTHLY_SPINE_CTES, monthly_series
from tillroll.plans.sql import with_cleaning
from tillroll.session import shared_path, stored

HOLDOUT_SPLIT_SQL = with_cleaning(
    """
SELECT ds, y,
       CASE WHEN row_number() OVER (ORDER BY ds DESC) <= greatest(least(3, count(*) OVER () - 12), 0)
            THEN 'test' ELSE 'train' END AS split
FROM monthly_spine
""",
    MONTHLY_SPINE_CTES,
)


def monthly_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.monthly_spine(monthly_series(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last months of the monthly series held out for backtesting."""
    return ops.holdout_split(monthly_spine(spark, data_dir))


def sarima_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal ARIMA fitted on the training months, predicting the holdout
    months, with the fit's AIC."""
    fits = ops.sarima_per_key(monthly_spine(spark, data_dir))
    return fits.where(F.col("kind") == "backtest").select("ds", "y", "yhat", "lower", "upper", "aic", "status")


def sarima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal ARIMA refitted on the whole series; three months ahead with
    95% intervals."""
    fits = ops.sarima_per_key(monthly_spine(spark, data_dir))
    return fits.where(F.col("kind") == "forecast").select("ds", "yhat", "lower", "upper", "aic", "status")


def country_sarima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest and forecast per country; short or gapped series get a status."""
    ident = cleaned(spark, data_dir).identified
    monthly = series.monthly_features(ident, keys=["country"]).select("country", "ds", "y")
    return ops.sarima_per_key(series.monthly_spine(monthly, ["country"]), keys=["country"])


def daily_spine(spark: SparkSession, data_dir: str, keys=()) -> DataFrame:
    ident = cleaned(spark, data_dir).identified
    return series.daily_spine(series.daily_revenue(ident, keys), keys)


def stl_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, weekly seasonal and residual parts of daily identified revenue."""
    return anomaly.stl_decompose(daily_spine(spark, data_dir))


def country_daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalous revenue days for every country from robust STL residuals.
    Countries with fewer than two weeks of days have null residuals and give
    no rows."""
    parts = anomaly.stl_decompose(daily_spine(spark, data_dir, ["country"]), keys=["country"])
    return anomaly.revenue_anomalies(parts, keys=["country"])


def stl_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalous days of the whole business from robust STL residuals."""
    return anomaly.revenue_anomalies(stl_decompose(spark, data_dir))


def _product_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.daily_revenue(cleaned(spark, data_dir).identified, ["stock_code"])


def products_not_judged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock codes without enough sales days to look for anomalies, with the reason, as the
    last run of :func:`product_daily_anomalies` stored them."""
    return spark.read.parquet(shared_path(spark, "tillroll", f"products-not-judged-{folder_tag(data_dir)}"))


def product_daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalous revenue days of every stock code that sells on most days.

    The other codes are stored with the reason in the shared folder, under
    ``products-not-judged``."""
    daily = stored(_product_days(spark, data_dir), "product-days")
    status = anomaly.series_status(daily, ["stock_code"])
    target = shared_path(spark, "tillroll", f"products-not-judged-{folder_tag(data_dir)}")
    status.where("reason IS NOT NULL").write.mode("overwrite").parquet(target)
    judged = status.where("reason IS NULL")
    spine = series.daily_spine(daily.join(judged, "stock_code", "left_semi"), ["stock_code"])
    return anomaly.revenue_anomalies(anomaly.stl_decompose(spine, ["stock_code"]), ["stock_code"])


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of every product in the held-out months and the next three, with the stock
    that covers demand with a chance of 95%."""
    units = stored(demand.monthly_units(cleaned(spark, data_dir).identified), "product-units")
    # One row a month, and at most three held out.
    months = holdout_split(spark, data_dir)
    last = months.agg(F.max("ds")).first()[0]
    return demand.demand_forecast(units, [r["ds"] for r in months.where("split = 'test'").collect()], last)
