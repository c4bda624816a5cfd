"""Segmentation queries: scaled features, k-means, the k sweep and the whole
segmentation job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import session
from tillroll.operators import rfm as rfm_ops
from tillroll.operators import segmentation as ops
from tillroll.plans.cleaning import cleaned
from tillroll.plans.sql import RFM_CTES, with_cleaning
from tillroll.sources import tables


def customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features (RFM, tenure, scores, logs) from the raw lines."""
    return rfm_ops.customer_features(cleaned(spark, data_dir).identified)


STANDARDIZE_SQL = with_cleaning(
    """
SELECT customer_id,
       CASE WHEN sr > 0 THEN (lr - mr) / sr ELSE lr - mr END AS z_recency,
       CASE WHEN sf > 0 THEN (lf - mf) / sf ELSE lf - mf END AS z_frequency,
       CASE WHEN sm > 0 THEN (lm - mm) / sm ELSE lm - mm END AS z_monetary
FROM (SELECT customer_id, lr, lf, lm,
             avg(lr) OVER () AS mr, stddev_pop(lr) OVER () AS sr,
             avg(lf) OVER () AS mf, stddev_pop(lf) OVER () AS sf,
             avg(lm) OVER () AS mm, stddev_pop(lm) OVER () AS sm
      FROM (SELECT customer_id, ln(1 + CAST(recency AS DOUBLE)) AS lr,
                   ln(1 + CAST(frequency AS DOUBLE)) AS lf, ln(1 + CAST(monetary AS DOUBLE)) AS lm
            FROM rfm))
""",
    RFM_CTES,
)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log RFM features standardised with the population deviation."""
    return ops.standardize(rfm_ops.log_features(rfm_ops.rfm_table(cleaned(spark, data_dir).identified)))


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize(spark, data_dir)


def kmeans_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """k-means on the scaled features (best of 20 seeded starts); one row per
    customer with its cluster and the fit's inertia."""
    return ops.kmeans_clusters(scaled_features(spark, data_dir), k=k).assignments


def k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inertia and silhouette for k = 2 to 7, 10 starts and 300 iterations each."""
    return ops.k_sweep(scaled_features(spark, data_dir))


@dataclass
class Segmentation:
    sweep: DataFrame
    chosen_k: int
    fit: ops.KMeansResult
    customers: DataFrame  # customer features with cluster and segment
    profiles: DataFrame
    points: DataFrame
    share: DataFrame
    actions: DataFrame | None


def segment_customers(
    features: DataFrame,
    playbook: DataFrame | None = None,
    ks=tuple(range(2, 8)),
    sweep_starts: int = 10,
    sweep_iter: int = 300,
    final_starts: int = 20,
    final_iter: int = 500,
) -> Segmentation:
    """Standardise, sweep k, choose k, fit k-means, name segments, and build the
    profile, scatter and share tables (and actions when a playbook is given).

    The scaled features and the clustered customers are stored once.
    """
    scaled = session.stored(ops.standardize(features), "scaled-features")
    sweep = ops.choose_k(ops.k_sweep(scaled, ks, sweep_starts, sweep_iter))
    chosen = int(sweep.where(F.col("chosen")).first()["k"])
    fit = ops.kmeans_clusters(scaled, k=chosen, starts=final_starts, max_iter=final_iter)
    clustered = features.join(fit.assignments.select("customer_id", "cluster"), "customer_id")
    labels = ops.segment_labels(ops.cluster_profiles(clustered))
    segmented = session.stored(clustered.join(F.broadcast(labels.select("cluster", "segment")), "cluster"), "segmented")
    share = ops.segment_share(segmented)
    return Segmentation(
        sweep=sweep,
        chosen_k=chosen,
        fit=fit,
        customers=segmented,
        profiles=ops.segment_profiles(segmented),
        points=ops.segment_points(segmented),
        share=share,
        actions=ops.segment_actions(share, playbook) if playbook is not None else None,
    )


def customer_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole segmentation job; returns each segment's share with its action."""
    features = session.stored(customer_table(spark, data_dir), "customer-features")
    seg = segment_customers(features, tables.action_playbook(spark, data_dir))
    return seg.share.join(seg.actions.select("segment", "action", "priority"), "segment", "left")
