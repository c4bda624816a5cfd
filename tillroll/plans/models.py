"""Model store: save the segmentation model (with its scaler) and the churn
model, load them back and score every customer."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import session
from tillroll.operators import churn as churn_ops
from tillroll.operators import segmentation as seg
from tillroll.plans.segments import customer_table


def save_model(model: PipelineModel, path: str) -> None:
    """Write a fitted pipeline to a new path."""
    model.write().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def model_store(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Fit, save, reload and score.

    Returns one row per customer with the reloaded models' cluster and churn
    probability, and whether each equals the in-memory model's output.
    """
    feats = session.stored(customer_table(spark, data_dir), "customer-features")
    logs = feats.select("customer_id", *seg.LOG_COLUMNS)
    fit = seg.kmeans_clusters(seg.standardize(logs), k=k)
    seg_model = seg.segmentation_model(logs, fit)
    labels = churn_ops.churn_labels(feats.select("customer_id", "recency"))
    cf = session.stored(churn_ops.churn_features(feats, labels), "churn-features")
    split = churn_ops.ordered_split(cf)
    train = cf.join(split, "customer_id").where(F.col("split") == "train").drop("split")
    churn = churn_ops.train_churn_model(train)

    root = session.fresh_shared_path(spark, "models")
    save_model(seg_model, f"{root}/segmentation")
    save_model(churn.pipeline, f"{root}/churn")
    seg_loaded = load_model(f"{root}/segmentation")
    churn_loaded = churn_ops.ChurnModel(load_model(f"{root}/churn"), churn.feature_cols)

    clusters = seg_loaded.transform(logs).select("customer_id", F.col("cluster").cast("int").alias("cluster"))
    original = fit.assignments.select("customer_id", F.col("cluster").alias("_fit_cluster"))
    probs = churn_loaded.score(cf).select("customer_id", "churn_probability")
    original_probs = churn.score(cf).select("customer_id", F.col("churn_probability").alias("_fit_probability"))
    return (
        clusters.join(original, "customer_id")
        .join(probs, "customer_id")
        .join(original_probs, "customer_id")
        .select(
            "customer_id",
            "cluster",
            "churn_probability",
            (F.col("cluster") == F.col("_fit_cluster")).alias("same_cluster"),
            (F.col("churn_probability") == F.col("_fit_probability")).alias("same_probability"),
        )
    )
