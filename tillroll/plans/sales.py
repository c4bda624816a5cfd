"""Sales analysis queries: revenue over time, baskets, weekly rhythm, returns,
products and countries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.stats import round_half_away_sql
from tillroll.operators import cross_sell as rules
from tillroll.operators import returned
from tillroll.operators import sales as ops
from tillroll.plans.cleaning import cleaned
from tillroll.plans.sql import with_cleaning

MONTHLY_CTES = """
monthly AS (
    SELECT CAST(date_trunc('month', invoice_ts) AS DATE) AS month,
           CAST(sum(line_revenue) AS DECIMAL(38,4)) AS revenue
    FROM identified GROUP BY 1
)
"""

BASKET_CTES = """
baskets AS (
    SELECT invoice_no, CAST(sum(line_revenue) AS DECIMAL(38,4)) AS total_revenue,
           CAST(sum(quantity) AS BIGINT) AS total_qty,
           CAST(count(DISTINCT stock_code) AS BIGINT) AS num_items
    FROM identified WHERE invoice_no IS NOT NULL GROUP BY invoice_no
)
"""

RETURN_RATE_CTES = """
return_months AS (
    SELECT CAST(date_trunc('month', invoice_ts) AS DATE) AS month,
           CAST(sum(CAST(abs(quantity) * unit_price AS DECIMAL(38,4))) AS DECIMAL(38,4)) AS return_value
    FROM returns GROUP BY 1
),
rates AS (
    SELECT m.month, m.revenue AS sales_revenue, r.return_value,
           CASE WHEN m.revenue <> 0
                THEN 100.0 * CAST(r.return_value AS DOUBLE) / CAST(m.revenue AS DOUBLE) END AS return_rate
    FROM monthly m JOIN return_months r USING (month)
)
"""

TOP_PRODUCTS_CTES = """
product_revenue AS (
    SELECT description, CAST(sum(line_revenue) AS DECIMAL(38,4)) AS revenue
    FROM identified WHERE description IS NOT NULL GROUP BY description
),
top AS (
    SELECT CAST(row_number() OVER (ORDER BY revenue DESC, description) AS INTEGER) AS rank,
           description, revenue
    FROM product_revenue
    QUALIFY rank <= 15
),
pareto AS (
    SELECT t.rank, t.description, t.revenue,
           CAST(sum(t.revenue) OVER (ORDER BY t.rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                AS DECIMAL(38,4)) AS cum_revenue,
           100.0 * CAST(sum(t.revenue) OVER (ORDER BY t.rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                        AS DOUBLE) / CAST(tot.total AS DOUBLE) AS cum_pct
    FROM top t CROSS JOIN (SELECT sum(line_revenue) AS total FROM identified) tot
)
"""


def _clean(spark: SparkSession, data_dir: str):
    return cleaned(spark, data_dir)


MONTHLY_REVENUE_SQL = with_cleaning("SELECT month, revenue FROM monthly", MONTHLY_CTES)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of identified sales per calendar month with sales."""
    return ops.monthly_revenue(_clean(spark, data_dir).identified)


REVENUE_KPIS_SQL = with_cleaning(
    """
SELECT CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue, CAST(count(*) AS BIGINT) AS months,
       CAST(sum(revenue) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS mean_monthly_revenue,
       CAST(max(revenue) AS DECIMAL(38,4)) AS peak_revenue,
       (SELECT strftime(month, '%Y-%m') FROM monthly ORDER BY revenue DESC, month LIMIT 1) AS peak_month
FROM monthly
""",
    MONTHLY_CTES,
)


def revenue_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, mean per month, peak month and peak revenue."""
    return ops.revenue_kpis(ops.monthly_revenue(_clean(spark, data_dir).identified))


YOY_GROWTH_SQL = with_cleaning(
    f"""
SELECT prev_year, last_year, prev_revenue, last_revenue,
       CASE WHEN CAST(prev_revenue AS DOUBLE) <> 0
            THEN {round_half_away_sql(
                "(100.0 * (CAST(last_revenue AS DOUBLE) - CAST(prev_revenue AS DOUBLE)) "
                "/ CAST(prev_revenue AS DOUBLE))", 1)} END AS growth_pct
FROM (
    SELECT CAST(max(yr) FILTER (WHERE pos = 2) AS INTEGER) AS prev_year,
           CAST(max(yr) FILTER (WHERE pos = 1) AS INTEGER) AS last_year,
           CAST(max(revenue) FILTER (WHERE pos = 2) AS DECIMAL(38,4)) AS prev_revenue,
           CAST(max(revenue) FILTER (WHERE pos = 1) AS DECIMAL(38,4)) AS last_revenue
    FROM (SELECT yr, revenue, row_number() OVER (ORDER BY yr DESC) AS pos
          FROM (SELECT year(invoice_ts) AS yr, sum(line_revenue) AS revenue FROM identified GROUP BY 1))
    WHERE pos <= 2
)
"""
)


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent revenue change between the last two calendar years present."""
    return ops.yoy_growth(_clean(spark, data_dir).identified)


INVOICE_BASKETS_SQL = with_cleaning("SELECT * FROM baskets", BASKET_CTES)


def invoice_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per invoice: basket value, quantity and distinct products."""
    return ops.invoice_baskets(_clean(spark, data_dir).identified)


BASKET_STATS_SQL = with_cleaning(
    """
SELECT CAST(count(*) AS BIGINT) AS baskets,
       quantile_cont(CAST(total_revenue AS DOUBLE), 0.5) AS median_value,
       CAST(sum(total_revenue) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS mean_value,
       quantile_cont(CAST(total_qty AS DOUBLE), 0.5) AS median_qty,
       quantile_cont(CAST(num_items AS DOUBLE), 0.5) AS median_items
FROM baskets
""",
    BASKET_CTES,
)


def basket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical basket: medians and mean."""
    return ops.basket_stats(ops.invoice_baskets(_clean(spark, data_dir).identified))


BASKET_HISTOGRAM_SQL = with_cleaning(
    """
SELECT s.measure, s.bin, r.lo + (s.bin - 1) * r.w AS bin_start, r.lo + s.bin * r.w AS bin_end,
       CAST(coalesce(b.baskets, 0) AS BIGINT) AS baskets, m.clipped_median
FROM (SELECT measure, CAST(i AS INTEGER) AS bin FROM ranges_w CROSS JOIN range(1, 41) t(i)) s
JOIN ranges_w r USING (measure)
JOIN medians m USING (measure)
LEFT JOIN (SELECT measure, bin, count(*) AS baskets FROM binned GROUP BY ALL) b USING (measure, bin)
""",
    BASKET_CTES
    + """,
long_values AS (
    SELECT 'total_revenue' AS measure, CAST(total_revenue AS DOUBLE) AS value FROM baskets
    UNION ALL SELECT 'total_qty', CAST(total_qty AS DOUBLE) FROM baskets
    UNION ALL SELECT 'num_items', CAST(num_items AS DOUBLE) FROM baskets
),
caps AS (SELECT measure, quantile_cont(value, 0.99) AS cap FROM long_values GROUP BY measure),
clipped AS (SELECT l.measure, least(l.value, c.cap) AS value FROM long_values l JOIN caps c USING (measure)),
ranges_w AS (
    SELECT measure, lo, hi, (hi - lo) / 40.0 AS w
    FROM (SELECT measure,
                 CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
                 CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi
          FROM (SELECT measure, min(value) AS mn, max(value) AS mx FROM clipped GROUP BY measure))
),
medians AS (SELECT measure, quantile_cont(value, 0.5) AS clipped_median FROM clipped GROUP BY measure),
binned AS (
    SELECT measure,
           CAST(b0 - CASE WHEN b0 > 1 AND value < lo + (b0 - 1) * w THEN 1 ELSE 0 END
                   + CASE WHEN b0 < 40 AND value >= lo + b0 * w THEN 1 ELSE 0 END AS INTEGER) AS bin
    FROM (SELECT c.measure, c.value, r.lo, r.w,
                 least(greatest(floor((c.value - r.lo) / r.w) + 1, 1), 40) AS b0
          FROM clipped c JOIN ranges_w r USING (measure))
)
""",
)


def basket_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty-bin histograms of the three basket measures, clipped at p99."""
    return ops.basket_histogram(ops.invoice_baskets(_clean(spark, data_dir).identified))


_HOUR_COLUMNS = ",\n".join(
    f"       CAST(coalesce(sum(n) FILTER (WHERE h = {h}), 0) AS BIGINT) AS h{h:02d}" for h in range(24)
)

WEEKDAY_HOUR_PIVOT_SQL = with_cleaning(
    f"""
SELECT d.weekday, CAST(d.day_index AS INTEGER) AS day_index,
{_HOUR_COLUMNS}
FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'), (5, 'Friday'),
             (6, 'Saturday'), (7, 'Sunday')) d(day_index, weekday)
LEFT JOIN (SELECT isodow(invoice_ts) AS day_index, hour(invoice_ts) AS h, count(*) AS n
           FROM identified GROUP BY ALL) c USING (day_index)
GROUP BY d.weekday, d.day_index
"""
)


def weekday_hour_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts by weekday and hour, Monday first, zero-filled."""
    return ops.weekday_hour_pivot(_clean(spark, data_dir).identified)


MONTHLY_RETURN_RATE_SQL = with_cleaning("SELECT * FROM rates", MONTHLY_CTES + "," + RETURN_RATE_CTES)


def monthly_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned value as a percent of identified revenue per month."""
    t = _clean(spark, data_dir)
    return ops.monthly_return_rate(t.returns, t.identified)


RETURN_RATE_KPIS_SQL = with_cleaning(
    f"""
SELECT CAST(count(*) AS BIGINT) AS months,
       {round_half_away_sql("avg(return_rate)", 2)} AS mean_return_rate,
       {round_half_away_sql("max(return_rate)", 2)} AS max_return_rate
FROM rates WHERE return_rate IS NOT NULL
""",
    MONTHLY_CTES + "," + RETURN_RATE_CTES,
)


def return_rate_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and highest monthly return rate."""
    t = _clean(spark, data_dir)
    return ops.return_rate_kpis(ops.monthly_return_rate(t.returns, t.identified))


ROLLING_REVENUE_SQL = with_cleaning(
    """
SELECT month, revenue,
       avg(CAST(revenue AS DOUBLE)) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
           AS rolling_mean
FROM monthly
""",
    MONTHLY_CTES,
)


def rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-month trailing mean over the months with sales."""
    return ops.rolling_revenue(ops.monthly_revenue(_clean(spark, data_dir).identified))


TOP_PRODUCTS_SQL = with_cleaning("SELECT rank, description, revenue FROM top", TOP_PRODUCTS_CTES)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top fifteen descriptions by revenue."""
    return ops.top_products(_clean(spark, data_dir).identified)


PARETO_PRODUCTS_SQL = with_cleaning("SELECT * FROM pareto", TOP_PRODUCTS_CTES)


def pareto_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative revenue share of the top products."""
    ident = _clean(spark, data_dir).identified
    return ops.pareto_products(ops.top_products(ident), ident)


PARETO_CUTOFF_SQL = with_cleaning(
    """
SELECT CAST(count(*) AS INTEGER) AS top_n,
       CAST(count(*) FILTER (WHERE cum_pct <= 80) + 1 AS INTEGER) AS cutoff,
       count(*) FILTER (WHERE cum_pct <= 80) + 1 <= count(*) AS reached
FROM pareto
""",
    TOP_PRODUCTS_CTES,
)


def pareto_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products needed to pass eighty percent of revenue."""
    ident = _clean(spark, data_dir).identified
    return ops.pareto_cutoff(ops.pareto_products(ops.top_products(ident), ident))


TOP_COUNTRIES_SQL = with_cleaning(
    """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, country) AS INTEGER) AS rank, country, revenue
FROM (SELECT country, CAST(sum(line_revenue) AS DECIMAL(38,4)) AS revenue
      FROM identified WHERE country IS NOT NULL GROUP BY country)
QUALIFY rank <= 10
"""
)


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten countries by revenue."""
    return ops.top_countries(_clean(spark, data_dir).identified)


COUNTRY_RETURN_RATES_SQL = with_cleaning(
    """
SELECT s.country, s.month, s.sales_revenue, r.return_value,
       CASE WHEN s.sales_revenue <> 0
            THEN 100.0 * CAST(r.return_value AS DOUBLE) / CAST(s.sales_revenue AS DOUBLE) END AS return_rate
FROM (SELECT country, CAST(date_trunc('month', invoice_ts) AS DATE) AS month,
             CAST(sum(line_revenue) AS DECIMAL(38,4)) AS sales_revenue
      FROM identified WHERE country IS NOT NULL GROUP BY ALL) s
JOIN (SELECT country, CAST(date_trunc('month', invoice_ts) AS DATE) AS month,
             CAST(sum(CAST(abs(quantity) * unit_price AS DECIMAL(38,4))) AS DECIMAL(38,4)) AS return_value
      FROM returns WHERE country IS NOT NULL GROUP BY ALL) r
USING (country, month)
"""
)


def country_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly return rate per country."""
    t = _clean(spark, data_dir)
    return ops.monthly_return_rate(t.returns, t.identified, keys=["country"])


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active customers per month and country."""
    return ops.approx_monthly_customers(_clean(spark, data_dir).identified)


def cross_sell_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products, bought together, lead to which further product."""
    return rules.cross_sell_rules(cleaned(spark, data_dir).identified)


# Every unit stands on a level of its customer's and product's stock: a purchase fills
# levels upwards and a return empties them downwards, so a returned unit belongs to what
# last filled its level.
RETURN_MATCHING_SQL = with_cleaning(
    """
SELECT customer_id, stock_code, invoice_ts AS returned_at, bought_at, CAST(count(*) AS BIGINT) AS units
FROM (SELECT *, lag(invoice_ts) OVER (PARTITION BY customer_id, stock_code, level ORDER BY invoice_ts, is_return) AS bought_at
      FROM (SELECT customer_id, stock_code, invoice_ts, is_return,
                   unnest(range(CAST(least(stock, stock - change) AS BIGINT), CAST(greatest(stock, stock - change) AS BIGINT))) AS level
            FROM stocks))
WHERE is_return
GROUP BY ALL
""",
    """
moves AS (
    SELECT customer_id, stock_code, invoice_ts, false AS is_return, sum(quantity) AS change FROM identified GROUP BY ALL
    UNION ALL
    SELECT customer_id, stock_code, invoice_ts, true, -sum(abs(quantity)) FROM returns
    WHERE customer_id IS NOT NULL GROUP BY ALL
),
stocks AS (
    SELECT *, sum(change) OVER (PARTITION BY customer_id, stock_code ORDER BY invoice_ts, is_return) AS stock
    FROM moves SEMI JOIN (SELECT * FROM moves WHERE is_return) r USING (customer_id, stock_code)
)
""",
)


def return_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase that every returned unit came from, to net returns from baskets."""
    tables = cleaned(spark, data_dir)
    return returned.match_returns(tables.identified, tables.returns)
