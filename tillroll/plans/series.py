"""Time-series queries: monthly features, daily revenue and complete calendars,
for the whole business and per country or product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import sales as sales_ops
from tillroll.operators import series as ops
from tillroll.plans.cleaning import cleaned
from tillroll.plans.sql import with_cleaning

MONTHLY_FEATURES_BODY = """
SELECT {keys}CAST(date_trunc('month', invoice_ts) AS DATE) AS ds,
       CAST(sum(line_revenue) AS DECIMAL(38,4)) AS y,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS num_transactions,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS num_active_customers,
       CAST(sum(line_revenue) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS avg_order_value,
       CAST(month(date_trunc('month', invoice_ts)) = 12 AS INTEGER) AS is_december,
       CAST(month(date_trunc('month', invoice_ts)) >= 10 AS INTEGER) AS is_q4,
       CAST(month(date_trunc('month', invoice_ts)) AS INTEGER) AS month_num
FROM identified {where}
GROUP BY {keys}date_trunc('month', invoice_ts)
"""

MONTHLY_FEATURES_SQL = with_cleaning(MONTHLY_FEATURES_BODY.format(keys="", where=""))


def monthly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly series with counts, mean line value and calendar flags."""
    return ops.monthly_features(cleaned(spark, data_dir).identified)


COUNTRY_MONTHLY_FEATURES_SQL = with_cleaning(
    MONTHLY_FEATURES_BODY.format(keys="country, ", where="WHERE country IS NOT NULL")
)


def country_monthly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly forecasting features for every country at once."""
    return ops.monthly_features(cleaned(spark, data_dir).identified, keys=["country"])


DAILY_CTES = """
daily AS (
    SELECT CAST(invoice_ts AS DATE) AS ds, CAST(sum(line_revenue) AS DECIMAL(38,4)) AS y
    FROM identified GROUP BY 1
),
daily_spine AS (
    SELECT CAST(g.d AS DATE) AS ds, CAST(coalesce(daily.y, 0) AS DECIMAL(38,4)) AS y
    FROM (SELECT unnest(generate_series(CAST(min(ds) AS TIMESTAMP), CAST(max(ds) AS TIMESTAMP),
                                        INTERVAL 1 DAY)) AS d FROM daily) g
    LEFT JOIN daily ON daily.ds = CAST(g.d AS DATE)
)
"""

DAILY_REVENUE_SQL = with_cleaning("SELECT ds, y FROM daily", DAILY_CTES)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per calendar date with sales."""
    return ops.daily_revenue(cleaned(spark, data_dir).identified)


MONTHLY_SPINE_CTES = """
monthly AS (
    SELECT CAST(date_trunc('month', invoice_ts) AS DATE) AS ds,
           CAST(sum(line_revenue) AS DECIMAL(38,4)) AS y
    FROM identified GROUP BY 1
),
monthly_spine AS (
    SELECT CAST(g.d AS DATE) AS ds, monthly.y
    FROM (SELECT unnest(generate_series(CAST(min(ds) AS TIMESTAMP), CAST(max(ds) AS TIMESTAMP),
                                        INTERVAL 1 MONTH)) AS d FROM monthly) g
    LEFT JOIN monthly ON monthly.ds = CAST(g.d AS DATE)
)
"""

MONTHLY_SPINE_SQL = with_cleaning("SELECT ds, y FROM monthly_spine", MONTHLY_SPINE_CTES)


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue as (ds, y) for the months with sales."""
    monthly = sales_ops.monthly_revenue(cleaned(spark, data_dir).identified)
    return monthly.select(monthly["month"].alias("ds"), monthly["revenue"].alias("y"))


def monthly_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month from the first to the last, months without sales null."""
    return ops.monthly_spine(monthly_series(spark, data_dir))


DAILY_SPINE_SQL = with_cleaning("SELECT ds, y FROM daily_spine", DAILY_CTES)


def daily_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every date from the first to the last sales date, missing days zero."""
    return ops.daily_spine(ops.daily_revenue(cleaned(spark, data_dir).identified))


PRODUCT_MONTHLY_SPINE_SQL = with_cleaning(
    """
SELECT b.stock_code, CAST(b.d AS DATE) AS ds, m.y
FROM (SELECT stock_code,
             unnest(generate_series(CAST(min(ds) AS TIMESTAMP), CAST(max(ds) AS TIMESTAMP),
                                    INTERVAL 1 MONTH)) AS d
      FROM pm GROUP BY stock_code) b
LEFT JOIN pm m ON m.stock_code = b.stock_code AND m.ds = CAST(b.d AS DATE)
""",
    """
pm AS (
    SELECT stock_code, CAST(date_trunc('month', invoice_ts) AS DATE) AS ds,
           CAST(sum(line_revenue) AS DECIMAL(38,4)) AS y
    FROM identified GROUP BY ALL
)
""",
)


def product_monthly_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per stock code over its own span, gaps null."""
    return ops.product_monthly_spine(cleaned(spark, data_dir).identified)
