"""Customer segmentation: scaling, k-means, silhouette, choice of k, segment
names and the per-segment tables behind the profile, scatter and share views.

Features are the three log RFM columns standardised with the population
deviation. k-means runs from several seeds with the lowest inertia kept. Segment
names come from ranking cluster profiles, so they do not depend on the clusters'
numbers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillroll.operators import kmeans, rfm
from tillroll.schema import MONEY
from tillroll.session import fit_partitions, side_by_side, stored

LOG_COLUMNS = ["log_recency", "log_frequency", "log_monetary"]
Z_COLUMNS = ["z_recency", "z_frequency", "z_monetary"]

# Names given to clusters by their position in the ranking, best first.
SEGMENT_NAMES = ["Champions", "Loyal Customers", "Potential Loyalists", "At Risk", "Hibernating"]
MICRO_SEGMENT_LAST = 19


# ---------------------------------------------------------------- scaling


def scaler_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row of mean and population deviation per column."""
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c)).alias(f"{c}_mean"), F.stddev_pop(F.col(c)).alias(f"{c}_sd")]
    return df.agg(*aggs)


def apply_scaler(df: DataFrame, stats: DataFrame, cols: Sequence[str], outs: Sequence[str]) -> DataFrame:
    """z = (x - mean) / sd, or x - mean where sd is 0. ``stats`` is one row."""
    joined = df.crossJoin(F.broadcast(stats))
    zs = []
    for c, o in zip(cols, outs):
        centred = F.col(c) - F.col(f"{c}_mean")
        sd = F.col(f"{c}_sd")
        zs.append(F.when(sd > 0, centred / sd).otherwise(centred).alias(o))
    keep = [c for c in df.columns]
    return joined.select(*keep, *zs)


def frozen_scaler(stats: Row, cols: Sequence[str], outs: Sequence[str]) -> SQLTransformer:
    """A pipeline stage applying fixed means and deviations, so a saved model
    carries the scaling it was trained with."""
    exprs = []
    for c, o in zip(cols, outs):
        mean = float(stats[f"{c}_mean"])
        sd = stats[f"{c}_sd"]
        centred = f"(`{c}` - CAST('{mean!r}' AS DOUBLE))"
        if sd is not None and float(sd) > 0:
            exprs.append(f"{centred} / CAST('{float(sd)!r}' AS DOUBLE) AS `{o}`")
        else:
            exprs.append(f"{centred} AS `{o}`")
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


def segmentation_model(logs: DataFrame, fit: "KMeansResult", cols: Sequence[str] = LOG_COLUMNS) -> PipelineModel:
    """Scaler plus fitted k-means as one model that scores log features."""
    stats = scaler_stats(logs.select(*cols), cols).first()
    return PipelineModel(stages=[frozen_scaler(stats, cols, Z_COLUMNS), fit.stage])


def standardize(logs: DataFrame, cols: Sequence[str] = LOG_COLUMNS, outs: Sequence[str] = Z_COLUMNS) -> DataFrame:
    """customer_id and one z column per feature, over all customers."""
    base = logs.select("customer_id", *cols)
    return apply_scaler(base, scaler_stats(base, cols), cols, outs).select("customer_id", *outs)


# ---------------------------------------------------------------- k-means


@dataclass
class KMeansResult:
    fit: kmeans.Fit
    assignments: DataFrame  # customer_id, cluster, inertia
    features: Sequence[str]

    @property
    def inertia(self) -> float:
        return self.fit.inertia

    @property
    def k(self) -> int:
        return len(self.fit.centres)

    @property
    def stage(self) -> SQLTransformer:
        """A pipeline stage that adds the nearest cluster, so that the fit can be saved."""
        found = kmeans.nearest(self.features, self.fit.centres)
        return SQLTransformer(statement=f"SELECT *, {found} AS cluster FROM __THIS__")


def _fits(scaled: DataFrame, ks: Sequence[int], starts: int, seed: int, max_iter: int, features: Sequence[str]):
    """The best of ``starts`` fits for each k, all fitted together."""
    points = scaled.select("customer_id", *features)
    cells = _cells(points.withColumn("_one", F.lit(0)), features, "_one", 32, 8000)
    summary = cells.select(F.col("_n").alias("n"), *[F.col(f"_m_{f}").alias(f) for f in features])
    # In an order of their own, so that a seed always draws the same first centres.
    summary = summary.toPandas().sort_values(list(features), ignore_index=True)
    data = points.repartition(fit_partitions(points)).persist()
    try:
        wanted = [(k, seed + i) for k in ks for i in range(starts)]
        found = kmeans.fit_all(data, features, summary, wanted, max_iter)
    finally:
        data.unpersist()
    results = {}
    for i, k in enumerate(ks):
        fit = kmeans.best(found[i * starts : (i + 1) * starts])
        assigned = points.select(
            "customer_id", kmeans.cluster_of(features, fit).alias("cluster"), F.lit(fit.inertia).alias("inertia")
        )
        results[k] = KMeansResult(fit, assigned, features)
    return results


def kmeans_clusters(
    scaled: DataFrame,
    k: int = 4,
    starts: int = 20,
    seed: int = 42,
    max_iter: int = 500,
    features: Sequence[str] = Z_COLUMNS,
) -> KMeansResult:
    """Best of ``starts`` k-means fits (seeds ``seed``, ``seed + 1``, ...) by
    inertia, preferring fits whose k clusters are all non-empty.

    See :mod:`tillroll.operators.kmeans`. Without customers there are no assignments.
    """
    return _fits(scaled, [k], starts, seed, max_iter, features)[k]


def centroid_distances(assigned: DataFrame, features: Sequence[str] = Z_COLUMNS) -> DataFrame:
    """Per point: distance to its own cluster mean and to the nearest other mean.

    Cluster means form a k-row table, broadcast to every point."""
    means = assigned.groupBy("cluster").agg(*[F.avg(c).alias(f"m_{c}") for c in features])
    pairs = assigned.crossJoin(F.broadcast(means.withColumnRenamed("cluster", "other")))
    d2 = sum((F.col(c) - F.col(f"m_{c}")) ** 2 for c in features)
    return pairs.groupBy("customer_id", "cluster").agg(
        F.min(F.when(F.col("other") == F.col("cluster"), d2)).alias("own_d2"),
        F.min(F.when(F.col("other") != F.col("cluster"), d2)).alias("other_d2"),
    )


# ---------------------------------------------------------------- silhouette


def _cells(points: DataFrame, features: Sequence[str], cluster: str, parts: int, most_cells: int) -> DataFrame:
    """Points of one cluster in one cell of a grid: their number, mean and spread.

    The grid halves its cells as long as about ``most_cells`` or fewer hold points.
    """
    points = stored(points.select(F.col(cluster).alias("_c"), *features), "clustered-points")
    bounds = points.agg(
        *[F.min(f).alias(f"_lo_{f}") for f in features], *[F.max(f).alias(f"_hi_{f}") for f in features]
    )

    def part(f: str, parts: int) -> Column:
        share = F.try_divide(F.col(f) - F.col(f"_lo_{f}"), F.col(f"_hi_{f}") - F.col(f"_lo_{f}"))
        return F.least(F.floor(F.coalesce(share, F.lit(0.0)) * parts), F.lit(parts - 1))

    placed = points.crossJoin(F.broadcast(bounds))
    finer = [parts << i for i in range(1, 16)]
    filled = placed.agg(
        *[F.approx_count_distinct(F.xxhash64("_c", *[part(f, n) for f in features])).alias(str(n)) for n in finer]
    ).first()
    parts = max([parts, *(n for n in finer if filled[str(n)] <= most_cells)])
    return (
        placed.groupBy("_c", *[part(f, parts).alias(f"_part_{f}") for f in features])
        .agg(
            F.count(F.lit(1)).alias("_n"),
            sum(F.var_pop(f) for f in features).alias("_var"),
            *[F.avg(f).alias(f"_m_{f}") for f in features],
        )
        .repartition(points.sparkSession.sparkContext.defaultParallelism)
        .withColumn("_cell", F.monotonically_increasing_id())
    )


def silhouette(
    points: DataFrame, features: Sequence[str] = Z_COLUMNS, cluster: str = "cluster", parts: int = 32,
    most_cells: int = 8000,
) -> DataFrame:
    """One row: number of clusters and mean silhouette on true Euclidean distance.

    s = (b - a) / max(a, b), where a is the mean distance to the rest of the point's
    cluster and b the smallest mean distance to another cluster; a singleton, or
    a = b = 0, scores 0.

    Every point counts. Each feature's range is cut into ``parts`` equal parts, or twice,
    four times as many and so on while the points fill no more than about ``most_cells``
    cells, and the points of a cluster that share a cell are scored together, at their mean; a distance
    between cells adds their spread. Cells of one point are exact. There are at most
    ``most_cells`` or ``parts ** len(features)`` cells a cluster, whichever is more, however
    many points there are, and only this bounded table is broadcast and compared with itself.
    """
    cells = stored(_cells(points, features, cluster, parts, most_cells), "cells")
    other = cells.select([F.col(c).alias(f"_other{c}") for c in cells.columns])
    pairs = cells.crossJoin(F.broadcast(other))
    apart = sum((F.col(f"_m_{f}") - F.col(f"_other_m_{f}")) ** 2 for f in features)
    between = F.col("_other_n") * F.sqrt(apart + F.col("_var") + F.col("_other_var"))
    # A point meets the other _n - 1 of its own cell, each 2 var n / (n - 1) away, squared.
    within = F.sqrt(2 * F.col("_var") * F.col("_n") * (F.col("_n") - 1))
    per_cluster = pairs.groupBy("_cell", "_c", "_n", "_other_c").agg(
        F.sum(F.when(F.col("_cell") == F.col("_other_cell"), within).otherwise(between)).alias("_sum"),
        F.sum("_other_n").alias("_size"),
    )
    own = F.col("_c") == F.col("_other_c")
    scored = per_cluster.groupBy("_cell", "_c", "_n").agg(
        F.max(F.when(own, F.try_divide(F.col("_sum"), F.col("_size") - 1))).alias("_a"),
        F.min(F.when(~own, F.col("_sum") / F.col("_size"))).alias("_b"),
    )
    a, b = F.col("_a"), F.col("_b")
    s = F.when(a.isNull() | b.isNull(), 0.0).otherwise(F.coalesce(F.try_divide(b - a, F.greatest(a, b)), F.lit(0.0)))
    return scored.agg(
        F.count_distinct("_c").cast("int").alias("clusters"),
        F.try_divide(F.sum(s * F.col("_n")), F.sum("_n")).alias("silhouette"),
    )


def choose_k(sweep: DataFrame, fallback: int = 4, max_k: int = 6) -> DataFrame:
    """Flag the smallest k with the highest silhouette; a winner above
    ``max_k`` is replaced by ``fallback``. The sweep has one row per k."""
    best = sweep.agg(
        F.min_by("k", F.struct((-F.col("silhouette")).alias("s"), F.col("k").alias("k"))).alias("_best")
    ).select(F.when(F.col("_best") > max_k, F.lit(fallback)).otherwise(F.col("_best")).alias("_chosen"))
    return sweep.crossJoin(best).select(
        F.col("k").cast("int").alias("k"),
        *[c for c in sweep.columns if c != "k"],
        (F.col("k") == F.col("_chosen")).alias("chosen"),
    )


def k_sweep(
    scaled: DataFrame,
    ks: Sequence[int] = tuple(range(2, 8)),
    starts: int = 10,
    max_iter: int = 300,
    seed: int = 42,
) -> DataFrame:
    """Inertia and silhouette of the best k-means fit for each k.

    All fits move in the same passes, and the silhouettes are measured side by side."""
    spark = scaled.sparkSession
    # Every k reads the same features: store them once.
    scaled = stored(scaled, "scaled-features")
    fits = _fits(scaled, list(ks), starts, seed, max_iter, Z_COLUMNS)

    def row(k: int) -> tuple:
        points = scaled.withColumn("cluster", kmeans.cluster_of(Z_COLUMNS, fits[k].fit))
        return int(k), fits[k].inertia, silhouette(points).first()["silhouette"]

    rows = side_by_side([partial(row, k) for k in ks])
    return spark.createDataFrame(rows, "k int, inertia double, silhouette double")


# ---------------------------------------------------------------- naming and profiles


def cluster_profiles(customers: DataFrame) -> DataFrame:
    """Per cluster: customers and unscaled mean recency, frequency and spend."""
    return customers.groupBy("cluster").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.avg(F.col("recency").cast("double")).alias("mean_recency"),
        F.avg(F.col("frequency").cast("double")).alias("mean_frequency"),
        (F.sum("monetary").cast("double") / F.count(F.lit(1)).cast("double")).alias("mean_monetary"),
    )


def _average_rank(col: Column, descending: bool = False) -> Column:
    order = col.desc() if descending else col.asc()
    ties = F.count(F.lit(1)).over(Window.partitionBy(col))
    return F.rank().over(Window.orderBy(order)) + (ties - 1) / F.lit(2.0)


def segment_name(position: Column) -> Column:
    expr = F.when(position > MICRO_SEGMENT_LAST, F.concat(F.lit("Segment "), position.cast("string")))
    expr = F.when(
        position > len(SEGMENT_NAMES), F.concat(F.lit("Micro-Segment "), position.cast("string"))
    ).otherwise(expr)
    for i, name in reversed(list(enumerate(SEGMENT_NAMES, start=1))):
        expr = F.when(position == i, F.lit(name)).otherwise(expr)
    return expr


def segment_labels(profiles: DataFrame) -> DataFrame:
    """cluster -> segment from profile ranks.

    composite = -rank(recency) + rank(frequency) + rank(spend), ranks ascending
    with ties averaged; position = average rank of composite descending,
    truncated. The profile table has one row per cluster, so these windows
    run on k rows.
    """
    ranked = profiles.select(
        "cluster",
        (
            -_average_rank(F.col("mean_recency"))
            + _average_rank(F.col("mean_frequency"))
            + _average_rank(F.col("mean_monetary"))
        ).alias("composite"),
    )
    positioned = ranked.select("cluster", F.floor(_average_rank(F.col("composite"), True)).cast("int").alias("position"))
    return positioned.select("cluster", "position", segment_name(F.col("position")).alias("segment"))


def label_segments(customers: DataFrame) -> DataFrame:
    """customer_id, cluster, segment for customers carrying RFM and a cluster."""
    labels = segment_labels(cluster_profiles(customers))
    # One row per cluster: bounded by k.
    return customers.join(F.broadcast(labels.select("cluster", "segment")), "cluster").select(
        "customer_id", "cluster", "segment"
    )


def segment_migration(
    identified: DataFrame, cluster: Callable[[DataFrame], DataFrame], days_between: int = 90
) -> DataFrame:
    """Segment of each customer now and ``days_between`` days earlier.

    ``cluster`` adds a column ``cluster`` to a customer table with RFM values and scores.
    Each snapshot reads only the lines before it, and names its clusters by their own
    profiles. ``segment_before`` is null for customers who had not bought anything by then.
    """
    latest = rfm.default_snapshot(identified).first()["snapshot"]

    def segments(snapshot: dt.datetime | None, name: str) -> DataFrame:
        lines = identified.where(F.col("invoice_ts") < F.lit(snapshot and str(snapshot)).cast("timestamp_ntz"))
        customers = stored(rfm.rfm_table(lines, snapshot), "snapshot-customers")
        clustered = cluster(customers.join(rfm.rfm_scores(customers), "customer_id"))
        return label_segments(clustered).select("customer_id", F.col("segment").alias(name))

    before = segments(latest and latest - dt.timedelta(days=days_between), "segment_before")
    after = segments(latest, "segment_after")
    return after.join(before, "customer_id", "left").select("customer_id", "segment_before", "segment_after")


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Min-max scaled R, F, M averaged per segment, recency inverted."""
    cols = ["recency", "frequency", "monetary"]
    bounds = segmented.agg(
        *[F.min(F.col(c).cast("double")).alias(f"{c}_min") for c in cols],
        *[F.max(F.col(c).cast("double")).alias(f"{c}_max") for c in cols],
    )
    scaled = segmented.crossJoin(F.broadcast(bounds)).select(
        "segment",
        *[
            F.try_divide(
                F.col(c).cast("double") - F.col(f"{c}_min"), F.col(f"{c}_max") - F.col(f"{c}_min")
            ).alias(c)
            for c in cols
        ],
    )
    return scaled.groupBy("segment").agg(
        (F.lit(1.0) - F.avg("recency")).alias("recency_inverted"),
        F.avg("frequency").alias("frequency"),
        F.avg("monetary").alias("monetary"),
    )


def segment_points(segmented: DataFrame) -> DataFrame:
    return segmented.select(
        "customer_id",
        "segment",
        "recency",
        "monetary",
        (F.col("frequency") * 8).cast("long").alias("point_size"),
    )


def segment_share(segmented: DataFrame) -> DataFrame:
    """Customers and revenue per segment with their percent of the totals."""
    per = segmented.groupBy("segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.sum("monetary").cast(MONEY).alias("revenue"),
    )
    totals = segmented.agg(
        F.count(F.lit(1)).cast("long").alias("_all_customers"),
        F.sum("monetary").cast(MONEY).alias("_all_revenue"),
    )
    return per.crossJoin(F.broadcast(totals)).select(
        "segment",
        "customers",
        "revenue",
        F.try_divide(F.lit(100.0) * F.col("customers").cast("double"), F.col("_all_customers").cast("double")).alias(
            "customer_pct"
        ),
        F.try_divide(F.lit(100.0) * F.col("revenue").cast("double"), F.col("_all_revenue").cast("double")).alias(
            "revenue_pct"
        ),
    ).orderBy(F.col("revenue").desc(), F.col("segment"))


def current_actions(playbook: DataFrame) -> DataFrame:
    """Latest row per exact segment name, even when its action is empty; on
    equal times the smallest action. The lookup is a small hand-kept table."""
    w = Window.partitionBy("segment").orderBy(F.col("updated_at").desc(), F.col("action").asc_nulls_first())
    return (
        playbook.withColumn("_pos", F.row_number().over(w))
        .where(F.col("_pos") == 1)
        .select("segment", "action", "priority")
    )


def segment_actions(share: DataFrame, playbook: DataFrame) -> DataFrame:
    """Attach the current action and priority to each segment."""
    actions = current_actions(playbook)
    return share.join(actions, "segment", "left").select(
        "segment", "customers", "action", F.col("priority").cast("int").alias("priority")
    )
