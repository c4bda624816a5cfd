"""Churn labels, features, splits, the boosted-tree classifier and its
evaluation.

A customer is churned when recency exceeds a threshold (90 days). The default
features include log recency, which encodes the label, so the classifier scores
near-perfectly; ``feature_cols`` lets a caller choose features taken before a
cutoff instead. Splits are by customer id order, not random; the customers at
their borders are found by counting, without ranking the others.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.ranking import running_total, running_totals
from tillroll.functions.selection import after, rows_at
from tillroll.functions.stats import round_half_away
from tillroll.operators import boosting
from tillroll.operators.boosting import BoostedTrees
from tillroll.operators.segmentation import frozen_scaler, scaler_stats
from tillroll.session import side_by_side, stored

FEATURES = ["log_recency", "log_frequency", "log_monetary", "rfm_score", "tenure_days"]


def churn_labels(rfm: DataFrame, threshold: int = 90) -> DataFrame:
    """customer_id, recency, churned (recency > threshold) and the overall rate."""
    labelled = rfm.select("customer_id", "recency", (F.col("recency") > threshold).cast("int").alias("churned"))
    rate = labelled.agg(F.avg(F.col("churned").cast("double")).alias("churn_rate"))
    return labelled.crossJoin(F.broadcast(rate))


def churn_features(features: DataFrame, labels: DataFrame, feature_cols: Sequence[str] = FEATURES) -> DataFrame:
    """Model inputs as doubles with nulls as 0, plus the label."""
    joined = features.join(labels.select("customer_id", "churned"), "customer_id")
    return joined.select(
        "customer_id",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in feature_cols],
        F.col("churned").cast("int").alias("churned"),
    )


def ordered_split(rows: DataFrame, train_share: float = 0.8) -> DataFrame:
    """customer_id and split: the first floor(share * n) by id train."""
    ids = stored(rows.select("customer_id"), "customer-ids")
    n, at = rows_at(ids, ["customer_id"], lambda n: [math.floor(n * train_share) - 1]).get((), (0, {}))
    last = next(iter(at.values()), None)
    test = after(["customer_id"], last) if last else F.lit(True)
    return ids.select("customer_id", F.when(test, "test").otherwise("train").alias("split"))


def stratified_folds(train: DataFrame, folds: int = 5, label: str = "churned") -> DataFrame:
    """fold = floor(folds * (r - 1) / n_c), r the id rank within the class.

    Only the first customer of each fold is looked for; the rest are compared with it."""
    ids = stored(train.select("customer_id", F.col(label).cast("int").alias(label)), "customer-labels")
    firsts = rows_at(ids, ["customer_id"], lambda n: [-(-f * n // folds) for f in range(1, folds)], [label])
    fold = F.lit(0)
    for (value,), (n, at) in firsts.items():
        starts = [at[-(-f * n // folds)] for f in range(1, folds) if -(-f * n // folds) in at]
        passed = sum([after(["customer_id"], s, or_equal=True).cast("int") for s in starts], F.lit(0))
        fold = F.when(F.col(label).eqNullSafe(F.lit(value)), passed).otherwise(fold)
    return ids.select("customer_id", label, fold.cast("int").alias("fold"))


# ---------------------------------------------------------------- model


@dataclass
class ChurnModel:
    """A fitted pipeline: frozen training-set scaler, then boosted trees."""

    pipeline: PipelineModel
    feature_cols: list[str]

    def score(self, rows: DataFrame) -> DataFrame:
        """Adds churn_probability to rows carrying the feature columns."""
        return self.pipeline.transform(rows).drop(*_scaled(self.feature_cols))


def _scaled(cols: Sequence[str]) -> list[str]:
    return [f"z_{c}" for c in cols]


def _fitted(
    rows: DataFrame, cols: Sequence[str], label: str, held_out: Sequence[int | None] = (None,), fold: str | None = None, **params
) -> list[ChurnModel]:
    """A model for each fold held out, all on features standardised over all rows."""
    data = rows.select(*cols, label, *([fold] if fold else [])).persist()
    try:
        scaler = frozen_scaler(scaler_stats(data, cols).first(), cols, _scaled(cols))
        fits = boosting.fit_all(scaler.transform(data), _scaled(cols), label, held_out, fold, **params)
    finally:
        data.unpersist()
    stages = [BoostedTrees.of(fit, _scaled(cols), "churn_probability") for fit in fits]
    return [ChurnModel(PipelineModel([scaler, stage]), list(cols)) for stage in stages]


def train_churn_model(
    train: DataFrame, feature_cols: Sequence[str] = FEATURES, label: str = "churned", trees: int = 200, **params
) -> ChurnModel:
    """Gradient-boosted trees on features standardised with the training rows' mean and
    population deviation, which are frozen into the pipeline. ``params`` go to
    :func:`tillroll.operators.boosting.fit_all`."""
    return _fitted(train, list(feature_cols), label, trees=trees, **params)[0]


def feature_importance(model: ChurnModel, report_top: int = 4) -> DataFrame:
    """importance (sums to 1), rank, above the median of all, and in the report."""
    spark = SparkSession.builder.getOrCreate()
    rows = list(zip(model.feature_cols, model.pipeline.stages[-1].fit.importance))
    df = spark.createDataFrame(rows, "feature string, importance double")
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature"))).cast("int")
    )
    median = df.agg(F.median("importance").alias("_med"))
    return ranked.crossJoin(median).select(
        "feature",
        "importance",
        "rank",
        (F.col("importance") > F.col("_med")).alias("above_median"),
        (F.col("rank") <= report_top).alias("in_report"),
    )


# ---------------------------------------------------------------- evaluation


def _score_groups(scored: DataFrame, label: str, score: str) -> DataFrame:
    return scored.groupBy(F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).cast("long").alias("pos"),
        F.count_if(F.col(label) == 0).cast("long").alias("neg"),
    )


def roc_auc(scored: DataFrame, label: str = "churned", score: str = "score") -> DataFrame:
    """positives, negatives and AUC = U / (positives * negatives), ties half.

    Scores are grouped by distinct value, and the negatives below each value
    come from a distributed running total in score order."""
    groups = _score_groups(scored, label, score)
    cum = running_total(groups, ["score"], "neg", "_neg_upto")
    u = F.col("pos") * ((F.col("_neg_upto") - F.col("neg")).cast("double") + F.col("neg") / 2.0)
    row = cum.agg(
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
        F.sum(u).alias("_u"),
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        round_half_away(F.col("_u") / (F.col("positives").cast("double") * F.col("negatives").cast("double")), 4),
    )
    return row.select(
        F.coalesce(F.col("positives"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("long").alias("negatives"),
        auc.alias("auc"),
    )


def auc_value(scored: DataFrame, label: str = "churned", score: str = "score") -> float | None:
    """Unrounded AUC as a Python float (a single aggregate row)."""
    groups = _score_groups(scored, label, score)
    cum = running_total(groups, ["score"], "neg", "_neg_upto")
    u = F.col("pos") * ((F.col("_neg_upto") - F.col("neg")).cast("double") + F.col("neg") / 2.0)
    r = cum.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"), F.sum(u).alias("u")).first()
    if not r["p"] or not r["n"]:
        return None
    return float(r["u"]) / (float(r["p"]) * float(r["n"]))


def roc_curve(scored: DataFrame, label: str = "churned", score: str = "score") -> DataFrame:
    """ROC points by descending threshold, collinear interior points dropped,
    (0, 0) first.

    One distributed running total over the distinct scores gives each
    threshold's index and cumulative false and true positives; the table is
    stored once, neighbours are found by equi-joins on the index, and the kept
    points are renumbered the same way. No single-task window runs over an
    unbounded number of thresholds.
    """
    groups = _score_groups(scored, label, score)
    cum = running_totals(groups, [F.col("score").desc()], {"i": None, "fps": "neg", "tps": "pos"})
    cum = stored(cum, "thresholds")
    totals = cum.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    prev = cum.select((F.col("i") + 1).alias("i"), F.col("fps").alias("fp_prev"), F.col("tps").alias("tp_prev"))
    nxt = cum.select((F.col("i") - 1).alias("i"), F.col("fps").alias("fp_next"), F.col("tps").alias("tp_next"))
    nb = cum.join(prev, "i", "left").join(nxt, "i", "left")
    interior = F.col("fp_prev").isNotNull() & F.col("fp_next").isNotNull()
    straight = ((F.col("fps") - F.col("fp_prev")) == (F.col("fp_next") - F.col("fps"))) & (
        (F.col("tps") - F.col("tp_prev")) == (F.col("tp_next") - F.col("tps"))
    )
    kept = nb.where(~(interior & straight)).select(
        F.col("score").cast("double").alias("threshold"), "fps", "tps", "i"
    )
    origin = cum.sparkSession.range(1).select(
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0).cast("long").alias("fps"),
        F.lit(0).cast("long").alias("tps"),
        F.lit(0).cast("long").alias("i"),
    )
    points = running_total(kept.unionByName(origin), ["i"], None, "point")
    # The totals are a single row.
    return points.crossJoin(F.broadcast(totals)).select(
        F.col("point").cast("int").alias("point"),
        "threshold",
        F.try_divide(F.col("fps").cast("double"), F.col("N").cast("double")).alias("fpr"),
        F.try_divide(F.col("tps").cast("double"), F.col("P").cast("double")).alias("tpr"),
    )


def classification_report(scored: DataFrame, label: str = "churned", prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and
    weighted averages. Counted from a 2 x 2 confusion table."""
    c = scored.agg(
        F.count_if((F.col(label) == 1) & (F.col(prediction) == 1)).alias("tp"),
        F.count_if((F.col(label) == 0) & (F.col(prediction) == 1)).alias("fp"),
        F.count_if((F.col(label) == 1) & (F.col(prediction) == 0)).alias("fn"),
        F.count_if((F.col(label) == 0) & (F.col(prediction) == 0)).alias("tn"),
    )

    def safe(num, den):
        return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))

    def f1(p, r):
        return F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))

    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    p1, r1 = safe(tp, tp + fp), safe(tp, tp + fn)
    p0, r0 = safe(tn, tn + fn), safe(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    total = s1 + s0
    wide = c.select(
        p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1"), s1.alias("s1"),
        safe(tp + tn, total).alias("acc"), total.alias("total"),
    )
    w0 = F.col("s0").cast("double")
    w1 = F.col("s1").cast("double")
    tot = F.col("total").cast("double")

    def weighted(a, b):
        return F.when(tot > 0, (F.col(a) * w0 + F.col(b) * w1) / tot).otherwise(F.lit(0.0))

    def row(label, precision, recall, f1_value, support):
        return F.struct(
            F.lit(label).alias("label"),
            precision.cast("double").alias("precision"),
            recall.cast("double").alias("recall"),
            f1_value.cast("double").alias("f1"),
            support.cast("long").alias("support"),
        )

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", none, none, F.col("acc"), F.col("total")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, F.col("total")),
        row("weighted avg", weighted("p0", "p1"), weighted("r0", "r1"), weighted("f0", "f1"), F.col("total")),
    )
    out = wide.select(F.inline(rows))
    return out.select(
        F.col("label"), F.col("precision"), F.col("recall"), F.col("f1"), F.col("support").cast("long").alias("support")
    )


def cross_validated_auc(
    features: DataFrame,
    folds: DataFrame,
    feature_cols: Sequence[str] = FEATURES,
    label: str = "churned",
    trees: int = 200,
    **params,
) -> DataFrame:
    """Mean and population deviation of the fold AUCs, 4 places.

    For each fold the classifier is trained on the other folds and scored on it. The
    classifiers grow together, and the fold AUCs are gathered as five numbers.
    Features are standardised once, over the rows of all folds."""
    cols = list(feature_cols)
    rows = features.select("customer_id", *cols, label).join(folds.select("customer_id", "fold"), "customer_id")
    data = stored(rows, "fold-features")
    spark = features.sparkSession
    n_folds = (data.agg(F.max("fold")).first()[0] or 0) + 1
    models = _fitted(data, cols, label, range(n_folds), "fold", trees=trees, **params)

    def measured(fold: int) -> tuple[int, float | None]:
        return fold, auc_value(models[fold].score(data.where(F.col("fold") == fold)), label, "churn_probability")

    aucs = side_by_side([partial(measured, fold) for fold in range(n_folds)])
    df = spark.createDataFrame(aucs, "fold int, auc double")
    return df.agg(
        F.count(F.lit(1)).cast("int").alias("folds"),
        round_half_away(F.avg("auc"), 4).alias("cv_auc_mean"),
        round_half_away(F.stddev_pop("auc"), 4).alias("cv_auc_std"),
    )


def home_country(identified: DataFrame) -> DataFrame:
    """customer_id and the country of most of the customer's lines; ties go to
    the smallest name. Lines are counted per (customer, country) first, a
    partial aggregate, so a customer with many lines costs no extra shuffle."""
    pairs = (
        identified.where(F.col("country").isNotNull())
        .groupBy("customer_id", "country")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return pairs.groupBy("customer_id").agg(
        F.min_by("country", F.struct((-F.col("_n")).alias("n"), F.col("country").alias("c"))).alias("country")
    )


def churn_by_country(labels: DataFrame, identified: DataFrame) -> DataFrame:
    """Per home country: customers, churned customers and churn rate.
    Customers without a known country form the null-country row."""
    joined = labels.select("customer_id", "churned").join(home_country(identified), "customer_id", "left")
    return joined.groupBy("country").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.sum("churned").cast("long").alias("churned"),
        (F.sum("churned").cast("double") / F.count(F.lit(1)).cast("double")).alias("churn_rate"),
    )
