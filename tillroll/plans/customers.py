"""Customer feature queries: RFM table, checks, tenure, scores and logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cohorts
from tillroll.operators import rfm as ops
from tillroll.operators.lifetime import lifetime_value
from tillroll.plans.cleaning import cleaned
from tillroll.plans.sql import RFM_CTES, SCORE_CTES, with_cleaning


def _identified(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned(spark, data_dir).identified


RFM_TABLE_SQL = with_cleaning(
    "SELECT customer_id, recency, frequency, monetary FROM rfm", RFM_CTES
)


def rfm_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: whole days since last purchase, invoices and spend."""
    return ops.rfm_table(_identified(spark, data_dir))


RFM_CHECKS_SQL = with_cleaning(
    """
SELECT CAST(count(*) AS BIGINT) AS customers, min(r.recency) AS min_recency, max(r.recency) AS max_recency,
       min(r.frequency) AS min_frequency, max(r.frequency) AS max_frequency,
       min(r.monetary) AS min_monetary, max(r.monetary) AS max_monetary,
       CAST(count(*) FILTER (WHERE a.last_purchase > s.snapshot) AS BIGINT) AS late_customers,
       CAST(count(*) FILTER (WHERE r.frequency < 1) AS BIGINT) AS low_frequency,
       CAST(count(*) FILTER (WHERE r.monetary <= 0) AS BIGINT) AS low_monetary,
       count(*) FILTER (WHERE a.last_purchase > s.snapshot) = 0
         AND count(*) FILTER (WHERE r.frequency < 1) = 0
         AND count(*) FILTER (WHERE r.monetary <= 0) = 0 AS passed
FROM rfm r JOIN activity a USING (customer_id) CROSS JOIN snapshot s
""",
    RFM_CTES,
)


def rfm_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range checks of the customer table, as one row. (The operator's strict
    mode raises instead when a check fails.)"""
    return ops.rfm_checks(_identified(spark, data_dir))


CUSTOMER_TENURE_SQL = with_cleaning(
    "SELECT customer_id, recency, frequency, monetary, first_purchase, tenure_days FROM rfm", RFM_CTES
)


def customer_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM with first purchase and whole days of tenure."""
    return ops.customer_tenure(_identified(spark, data_dir))


RECENCY_SCORE_SQL = with_cleaning(
    "SELECT s.customer_id, r.recency, s.r_score FROM scores s JOIN rfm r USING (customer_id)",
    RFM_CTES + "," + SCORE_CTES,
)


def recency_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency scored 5 (recent) to 1 on quantile edges of recency values."""
    return ops.recency_score(ops.rfm_table(_identified(spark, data_dir)))


FREQUENCY_MONETARY_SCORES_SQL = with_cleaning(
    """
SELECT s.customer_id, r.frequency, r.monetary, s.f_score, s.m_score
FROM scores s JOIN rfm r USING (customer_id)
""",
    RFM_CTES + "," + SCORE_CTES,
)


def frequency_monetary_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency and spend scored 1 to 5 on quantile bins of customer ranks."""
    return ops.frequency_monetary_scores(ops.rfm_table(_identified(spark, data_dir)))


RFM_SCORES_SQL = with_cleaning("SELECT * FROM rfm_scored", RFM_CTES + "," + SCORE_CTES)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM total and three-digit code per customer."""
    return ops.rfm_scores(ops.rfm_table(_identified(spark, data_dir)))


LOG_FEATURES_SQL = with_cleaning(
    """
SELECT customer_id, ln(1 + CAST(recency AS DOUBLE)) AS log_recency,
       ln(1 + CAST(frequency AS DOUBLE)) AS log_frequency,
       ln(1 + CAST(monetary AS DOUBLE)) AS log_monetary
FROM rfm
""",
    RFM_CTES,
)


def log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural log of one plus recency, frequency and spend."""
    return ops.log_features(ops.rfm_table(_identified(spark, data_dir)))


CUSTOMER_FEATURES_SQL = with_cleaning(
    """
SELECT r.customer_id, r.recency, r.frequency, r.monetary, r.first_purchase, r.tenure_days,
       s.r_score, s.f_score, s.m_score, s.rfm_score, s.rfm_segment,
       ln(1 + CAST(r.recency AS DOUBLE)) AS log_recency,
       ln(1 + CAST(r.frequency AS DOUBLE)) AS log_frequency,
       ln(1 + CAST(r.monetary AS DOUBLE)) AS log_monetary
FROM rfm r JOIN rfm_scored s USING (customer_id)
""",
    RFM_CTES + "," + SCORE_CTES,
)


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each customer is expected to spend over the next three months."""
    return lifetime_value(cleaned(spark, data_dir).identified)


COHORT_RETENTION_SQL = with_cleaning(
    """
SELECT c.cohort, m.month, c.customers, CAST(count(DISTINCT i.customer_id) AS BIGINT) AS active,
       count(DISTINCT i.customer_id) / c.customers AS retention,
       CAST(coalesce(sum(i.line_revenue), 0) AS DECIMAL(38,4)) AS revenue,
       CAST(sum(coalesce(sum(i.line_revenue), 0)) OVER (PARTITION BY c.cohort ORDER BY m.month) AS DOUBLE)
           / c.customers AS spend_to_date
FROM (SELECT cohort, count(*) AS customers FROM started GROUP BY cohort) c
JOIN (SELECT CAST(unnest(generate_series(min(cohort), (SELECT date_trunc('month', max(invoice_ts)) FROM identified),
                                         INTERVAL 1 MONTH)) AS DATE) AS month FROM started) m ON m.month >= c.cohort
LEFT JOIN (SELECT * FROM identified JOIN started USING (customer_id)) i
       ON i.cohort = c.cohort AND date_trunc('month', i.invoice_ts) = m.month
GROUP BY c.cohort, m.month, c.customers
""",
    """
started AS (
    SELECT customer_id, CAST(date_trunc('month', min(invoice_ts)) AS DATE) AS cohort FROM identified GROUP BY customer_id
)
""",
)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each first-purchase month's customers who buy in later months, and their
    spending so far."""
    return cohorts.cohort_retention(_identified(spark, data_dir))
