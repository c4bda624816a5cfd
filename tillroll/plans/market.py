"""Market comparison queries: home against international baskets."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.stats import erfc_sql, round_half_away_sql
from tillroll.operators import market as ops
from tillroll.plans.cleaning import cleaned
from tillroll.plans.sql import with_cleaning

MARKET_CTES = """
market_baskets AS (
    SELECT invoice_no, country,
           CASE WHEN country = 'United Kingdom' THEN 'home' ELSE 'international' END AS market,
           CAST(sum(line_revenue) AS DECIMAL(38,4)) AS basket_value
    FROM identified WHERE invoice_no IS NOT NULL AND country IS NOT NULL
    GROUP BY invoice_no, country
)
"""


def _baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.market_baskets(cleaned(spark, data_dir).identified)


MARKET_BASKETS_SQL = with_cleaning("SELECT * FROM market_baskets", MARKET_CTES)


def market_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket value per invoice and country, tagged home or international."""
    return _baskets(spark, data_dir)


_Z = "((abs(u - n1 * n2 / 2.0) - 0.5) / sqrt(n1 * n2 / 12.0 * ((n1 + n2 + 1.0) - ties / ((n1 + n2) * (n1 + n2 - 1.0)))))"

MANN_WHITNEY_SQL = with_cleaning(
    f"""
SELECT {round_half_away_sql("u", 2)} AS statistic,
       {round_half_away_sql("p", 6)} AS p_value,
       CASE WHEN p < 0.05 THEN 'REJECT H₀' ELSE 'FAIL TO REJECT H₀' END AS conclusion,
       {round_half_away_sql("home_median", 2)} AS home_median,
       {round_half_away_sql("intl_median", 2)} AS intl_median,
       {round_half_away_sql("u / (n1 * n2)", 4)} AS effect_size,
       CAST(n1 AS BIGINT) AS n_home, CAST(n2 AS BIGINT) AS n_intl
FROM (
    SELECT *, least(1.0, {erfc_sql("z / " + repr(math.sqrt(2.0)))}) AS p
    FROM (SELECT *, {_Z} AS z FROM stats)
)
""",
    MARKET_CTES
    + """,
value_counts AS (
    SELECT basket_value AS v,
           count(*) FILTER (WHERE market = 'home') AS home,
           count(*) FILTER (WHERE market = 'international') AS intl
    FROM market_baskets GROUP BY basket_value
),
stats AS (
    SELECT CAST(sum(home) AS DOUBLE) AS n1, CAST(sum(intl) AS DOUBLE) AS n2,
           sum(CAST(home AS DOUBLE) * (CAST(intl_below AS DOUBLE) + CAST(intl AS DOUBLE) / 2.0)) AS u,
           sum(CAST(home + intl AS DOUBLE) * CAST(home + intl AS DOUBLE) * CAST(home + intl AS DOUBLE)
               - CAST(home + intl AS DOUBLE)) AS ties,
           (SELECT quantile_cont(CAST(basket_value AS DOUBLE), 0.5) FROM market_baskets
            WHERE market = 'home') AS home_median,
           (SELECT quantile_cont(CAST(basket_value AS DOUBLE), 0.5) FROM market_baskets
            WHERE market = 'international') AS intl_median
    FROM (SELECT *, coalesce(sum(intl) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                        AS intl_below
          FROM value_counts)
)
""",
)


def mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sided Mann-Whitney U test, home against international baskets."""
    return ops.mann_whitney(_baskets(spark, data_dir))


MARKET_DISTRIBUTION_SQL = with_cleaning(
    """
SELECT c.invoice_no, c.country, c.market, c.clipped_value, q.q1, q.median, q.q3
FROM clipped c JOIN (SELECT market, quantile_cont(clipped_value, 0.25) AS q1,
                            quantile_cont(clipped_value, 0.5) AS median,
                            quantile_cont(clipped_value, 0.75) AS q3
                     FROM clipped GROUP BY market) q USING (market)
""",
    MARKET_CTES
    + """,
caps AS (
    SELECT market, quantile_cont(CAST(basket_value AS DOUBLE), 0.99) AS cap FROM market_baskets GROUP BY market
),
clipped AS (
    SELECT b.invoice_no, b.country, b.market, least(CAST(b.basket_value AS DOUBLE), c.cap) AS clipped_value
    FROM market_baskets b JOIN caps c USING (market)
)
""",
)


def market_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket values clipped at each market's 99th percentile, with quartiles."""
    return ops.market_distribution(_baskets(spark, data_dir))


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate basket value quantiles per country from bounded sketches."""
    return ops.approx_basket_quantiles(_baskets(spark, data_dir))
