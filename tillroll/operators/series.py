"""Revenue time series for forecasting: monthly features, daily revenue and
complete calendars (spines) per key.

A spine is generated per key from that key's first to last period with
``sequence``, so its size is bounded by the time span, and joined to the
observed periods; no key's data passes through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.schema import MONEY
from tillroll.operators.sales import month_of


def monthly_features(identified: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per month (and key): revenue, distinct invoices and customers, mean line
    revenue and calendar flags."""
    lines = identified
    for k in keys:
        lines = lines.where(F.col(k).isNotNull())
    agg = lines.groupBy(*keys, month_of(F.col("invoice_ts")).alias("ds")).agg(
        F.sum("line_revenue").cast(MONEY).alias("y"),
        F.count_distinct("invoice_no").cast("long").alias("num_transactions"),
        F.count_distinct("customer_id").cast("long").alias("num_active_customers"),
        F.count(F.lit(1)).alias("_lines"),
    )
    m = F.month("ds")
    return agg.select(
        *keys,
        "ds",
        "y",
        "num_transactions",
        "num_active_customers",
        # Mean line revenue from the exact decimal sum, so it does not depend on
        # the order in which partitions are added.
        (F.col("y").cast("double") / F.col("_lines").cast("double")).alias("avg_order_value"),
        (m == 12).cast("int").alias("is_december"),
        (m >= 10).cast("int").alias("is_q4"),
        m.cast("int").alias("month_num"),
    )


def daily_revenue(identified: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Revenue per date with sales (and per key)."""
    lines = identified
    for k in keys:
        lines = lines.where(F.col(k).isNotNull())
    return lines.groupBy(*keys, F.to_date("invoice_ts").alias("ds")).agg(
        F.sum("line_revenue").cast(MONEY).alias("y")
    )


def _spine(series: DataFrame, keys: Sequence[str], step: str) -> DataFrame:
    bounds = series.groupBy(*keys).agg(F.min("ds").alias("_first"), F.max("ds").alias("_last"))
    return bounds.select(
        *keys, F.explode(F.sequence("_first", "_last", F.expr(f"INTERVAL {step}"))).alias("ds")
    )


def monthly_spine(monthly: DataFrame, keys: Sequence[str] = (), value: str = "y") -> DataFrame:
    """Every month from each key's first to last; months without sales null."""
    spine = _spine(monthly.select(*keys, "ds", value), keys, "1 MONTH")
    return spine.join(monthly.select(*keys, "ds", value), [*keys, "ds"], "left").select(*keys, "ds", value)


def daily_spine(daily: DataFrame, keys: Sequence[str] = (), value: str = "y") -> DataFrame:
    """Every date from each key's first to last; dates without sales zero."""
    spine = _spine(daily.select(*keys, "ds", value), keys, "1 DAY")
    joined = spine.join(daily.select(*keys, "ds", value), [*keys, "ds"], "left")
    return joined.select(*keys, "ds", F.coalesce(F.col(value), F.lit(0).cast(MONEY)).cast(MONEY).alias(value))


def product_monthly_spine(identified: DataFrame) -> DataFrame:
    """Monthly revenue per stock code over that code's own span, gaps null."""
    monthly = identified.groupBy("stock_code", month_of(F.col("invoice_ts")).alias("ds")).agg(
        F.sum("line_revenue").cast(MONEY).alias("y")
    )
    return monthly_spine(monthly, ["stock_code"])
