"""Churn queries: labels, features, splits, the classifier, its scores and its
cross-validated accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import session
from tillroll.functions.stats import round_half_away
from tillroll.operators import churn as ops
from tillroll.operators import rfm as rfm_ops
from tillroll.operators.churn_forecast import churn_forecast as forecast_churn
from tillroll.operators.idle import return_curve
from tillroll.plans.cleaning import cleaned
from tillroll.plans.sql import RFM_CTES, SCORE_CTES, with_cleaning

CHURN_CTES = """
labels AS (
    SELECT customer_id, recency, CAST(recency > 90 AS INTEGER) AS churned FROM rfm
),
churn_features AS (
    SELECT r.customer_id,
           coalesce(ln(1 + CAST(r.recency AS DOUBLE)), 0.0) AS log_recency,
           coalesce(ln(1 + CAST(r.frequency AS DOUBLE)), 0.0) AS log_frequency,
           coalesce(ln(1 + CAST(r.monetary AS DOUBLE)), 0.0) AS log_monetary,
           coalesce(CAST(s.rfm_score AS DOUBLE), 0.0) AS rfm_score,
           coalesce(CAST(r.tenure_days AS DOUBLE), 0.0) AS tenure_days,
           l.churned
    FROM rfm r JOIN rfm_scored s USING (customer_id) JOIN labels l USING (customer_id)
),
split AS (
    SELECT customer_id,
           CASE WHEN row_number() OVER (ORDER BY customer_id) <= floor(0.8 * count(*) OVER ())
                THEN 'train' ELSE 'test' END AS split
    FROM churn_features
)
"""

ALL_CHURN_CTES = RFM_CTES + "," + SCORE_CTES + "," + CHURN_CTES


def _features(spark: SparkSession, data_dir: str):
    ident = cleaned(spark, data_dir).identified
    feats = rfm_ops.customer_features(ident)
    labels = ops.churn_labels(feats.select("customer_id", "recency"))
    return feats, labels


CHURN_LABELS_SQL = with_cleaning(
    "SELECT customer_id, recency, churned, avg(CAST(churned AS DOUBLE)) OVER () AS churn_rate FROM labels",
    ALL_CHURN_CTES,
)


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churned when the last purchase is more than ninety days before the snapshot."""
    return _features(spark, data_dir)[1]


CHURN_FEATURES_SQL = with_cleaning("SELECT * FROM churn_features", ALL_CHURN_CTES)


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs per customer with the label."""
    feats, labels = _features(spark, data_dir)
    return ops.churn_features(feats, labels)


ORDERED_SPLIT_SQL = with_cleaning("SELECT customer_id, split FROM split", ALL_CHURN_CTES)


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the first eighty percent of customers by id, test on the rest."""
    return ops.ordered_split(churn_features(spark, data_dir))


STRATIFIED_FOLDS_SQL = with_cleaning(
    """
SELECT customer_id, churned,
       CAST(floor(5 * (row_number() OVER (PARTITION BY churned ORDER BY customer_id) - 1)
                  / count(*) OVER (PARTITION BY churned)) AS INTEGER) AS fold
FROM churn_features JOIN split USING (customer_id) WHERE split = 'train'
""",
    ALL_CHURN_CTES,
)


def _split_features(spark: SparkSession, data_dir: str):
    # Splits, fits and scores all read the features: store them once.
    feats = session.stored(churn_features(spark, data_dir), "churn-features")
    split = ops.ordered_split(feats)
    with_split = feats.join(split, "customer_id")
    return feats, with_split


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five folds of the training customers, contiguous id blocks per class."""
    _, with_split = _split_features(spark, data_dir)
    return ops.stratified_folds(with_split.where(F.col("split") == "train"))


def fitted_model(spark: SparkSession, data_dir: str):
    feats, with_split = _split_features(spark, data_dir)
    train = with_split.where(F.col("split") == "train")
    return feats, with_split, ops.train_churn_model(train)


def churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree churn probabilities of the test customers."""
    _, with_split, model = fitted_model(spark, data_dir)
    test = with_split.where(F.col("split") == "test")
    return model.score(test).select("customer_id", "churned", "churn_probability")


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability of every customer, training rows included, 4 places."""
    feats, _, model = fitted_model(spark, data_dir)
    return model.score(feats).select(
        "customer_id", "churned", round_half_away(F.col("churn_probability"), 4).alias("churn_probability")
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each churn feature, ranked and flagged."""
    _, _, model = fitted_model(spark, data_dir)
    return ops.feature_importance(model)


def churn_cv_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated AUC on the training customers."""
    _, with_split = _split_features(spark, data_dir)
    train = with_split.where(F.col("split") == "train")
    folds = ops.stratified_folds(train)
    return ops.cross_validated_auc(train.drop("split"), folds)


COUNTRY_CHURN_RATES_SQL = with_cleaning(
    """
SELECT h.country, CAST(count(*) AS BIGINT) AS customers, CAST(sum(l.churned) AS BIGINT) AS churned,
       CAST(sum(l.churned) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS churn_rate
FROM labels l LEFT JOIN (
    SELECT customer_id, country
    FROM (SELECT customer_id, country, count(*) AS n FROM identified WHERE country IS NOT NULL GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, country) = 1
) h USING (customer_id)
GROUP BY h.country
""",
    ALL_CHURN_CTES,
)


def country_churn_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate of customers by their home country (the country of most of
    their lines), to show where lapsing concentrates."""
    ident = cleaned(spark, data_dir).identified
    labels = ops.churn_labels(rfm_ops.rfm_table(ident))
    return ops.churn_by_country(labels, ident)


CHURN_THRESHOLD_CURVE_SQL = with_cleaning(
    """
SELECT days, idle, returned, still_idle,
       1 - lead(still_idle, 90) OVER (ORDER BY days) / nullif(still_idle, 0) AS return_chance
FROM (SELECT days, idle, returned,
             product(1 - returned / CAST(idle AS DOUBLE)) OVER (ORDER BY days) AS still_idle
      FROM (SELECT CAST(t AS INTEGER) AS days, count(*) AS idle,
                   count(*) FILTER (WHERE closed AND g.days = t) AS returned
            FROM (SELECT unnest(generate_series(1, (SELECT max(days) FROM gaps))) AS t)
            JOIN gaps g ON g.days >= t GROUP BY t))
""",
    """
dates AS (SELECT DISTINCT customer_id, CAST(invoice_ts AS DATE) AS day FROM identified),
gaps AS (
    SELECT date_diff('day', day, coalesce(following, (SELECT max(day) FROM dates))) AS days,
           following IS NOT NULL AS closed
    FROM (SELECT day, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS following FROM dates)
)
""",
)


def churn_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely idle customers are to return, by days since their last purchase."""
    return return_curve(cleaned(spark, data_dir).identified)


def churn_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each customer buys nothing in the next ninety days, and the same forecast
    made ninety days earlier with what came of it."""
    return forecast_churn(cleaned(spark, data_dir).identified)
