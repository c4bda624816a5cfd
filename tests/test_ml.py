"""Planted-structure checks of k-means, the k sweep, the churn classifier and
the saved models."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tillroll.operators import churn, segmentation


@pytest.fixture(scope="module")
def blobs(spark):
    rng = np.random.default_rng(11)
    centres = np.array([[-4.0, 0.0, 0.0], [4.0, 0.0, 0.0], [0.0, 5.0, 3.0]])
    rows = []
    for g, c in enumerate(centres):
        for i in range(60):
            p = c + rng.normal(0, 0.4, 3)
            rows.append((g * 1000 + i, g, *map(float, p)))
    return spark.createDataFrame(rows, "customer_id long, truth int, z_recency double, z_frequency double, z_monetary double")


def test_kmeans_recovers_groups_and_is_a_fixed_point(blobs):
    fit = segmentation.kmeans_clusters(blobs, k=3, starts=3, max_iter=100)
    joined = fit.assignments.join(blobs, "customer_id")
    pairs = {(r["truth"], r["cluster"]) for r in joined.select("truth", "cluster").distinct().collect()}
    assert len(pairs) == 3 and len({c for _, c in pairs}) == 3
    d = segmentation.centroid_distances(joined).collect()
    assert all(r["own_d2"] <= r["other_d2"] * (1 + 1e-9) for r in d)


def test_k_sweep_prefers_three(blobs):
    sweep = segmentation.choose_k(segmentation.k_sweep(blobs, ks=(2, 3, 4), starts=2, max_iter=50))
    chosen = [r["k"] for r in sweep.where(F.col("chosen")).collect()]
    assert chosen == [3]


def _customers(spark, label_from_features=True, n=400, seed=5):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        recency = int(rng.integers(1, 400))
        freq = int(rng.integers(1, 20))
        churned = int(recency > 90) if label_from_features else int(rng.integers(0, 2))
        rows.append((i, float(np.log1p(recency)), float(np.log1p(freq)), float(rng.normal(5, 1)),
                     float(rng.integers(3, 16)), float(rng.integers(recency, 800)), churned))
    return spark.createDataFrame(
        rows,
        "customer_id long, log_recency double, log_frequency double, log_monetary double, "
        "rfm_score double, tenure_days double, churned int",
    )


def test_churn_model_finds_planted_signal_and_saves(spark, tmp_path):
    data = _customers(spark)
    split = churn.ordered_split(data)
    train = data.join(split, "customer_id").where(F.col("split") == "train").drop("split")
    test = data.join(split, "customer_id").where(F.col("split") == "test").drop("split")
    model = churn.train_churn_model(train, trees=20)
    scored = model.score(test)
    assert churn.auc_value(scored, score="churn_probability") > 0.99
    imp = churn.feature_importance(model).collect()
    assert [r["feature"] for r in imp if r["rank"] == 1] == ["log_recency"]
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0)
    path = str(tmp_path / "churn")
    model.pipeline.write().save(path)
    reloaded = churn.ChurnModel(PipelineModel.load(path), model.feature_cols)
    a = {r["customer_id"]: r["churn_probability"] for r in model.score(test).collect()}
    b = {r["customer_id"]: r["churn_probability"] for r in reloaded.score(test).collect()}
    assert a == b


def test_unrelated_label_scores_near_chance(spark):
    data = _customers(spark, label_from_features=False, n=600, seed=9)
    split = churn.ordered_split(data)
    train = data.join(split, "customer_id").where(F.col("split") == "train").drop("split")
    test = data.join(split, "customer_id").where(F.col("split") == "test").drop("split")
    model = churn.train_churn_model(train, trees=20)
    auc = churn.auc_value(model.score(test), score="churn_probability")
    assert 0.3 < auc < 0.7


def test_folds_are_contiguous_blocks(spark):
    data = _customers(spark, n=103)
    folds = churn.stratified_folds(data).collect()
    for cls in (0, 1):
        members = sorted((r["customer_id"], r["fold"]) for r in folds if r["churned"] == cls)
        seq = [f for _, f in members]
        assert seq == sorted(seq)
        sizes = [seq.count(f) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1


def test_roc_curve_ends_at_one(spark):
    rows = [(i, int(i % 3 == 0), float((i * 7) % 10) / 10) for i in range(60)]
    df = spark.createDataFrame(rows, "customer_id long, churned int, score double")
    pts = churn.roc_curve(df).orderBy("point").collect()
    assert (pts[0]["fpr"], pts[0]["tpr"], pts[0]["threshold"]) == (0.0, 0.0, None)
    assert (pts[-1]["fpr"], pts[-1]["tpr"]) == (1.0, 1.0)
    assert all(a["fpr"] <= b["fpr"] and a["tpr"] <= b["tpr"] for a, b in zip(pts, pts[1:]))


def test_silhouette_of_overlapping_clusters_is_close_to_exact(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(0, 1, (6000, 3))
    x[:, 1] = np.round(x[:, 1], 1)  # ties, as in counts of invoices
    labels = np.digitize(x.sum(1) + rng.normal(0, 0.5, len(x)), [-1.5, 0.0, 1.5])
    sums = np.zeros((len(x), 4))
    for start in range(0, len(x), 500):
        apart = np.sqrt(((x[start : start + 500, None] - x[None]) ** 2).sum(2))
        sums[start : start + 500] = apart @ np.eye(4)[labels]
    sizes = np.bincount(labels)
    rows = np.arange(len(x))
    own = sums[rows, labels] / (sizes[labels] - 1)
    means = sums / sizes
    means[rows, labels] = np.inf
    other = means.min(1)
    exact = ((other - own) / np.maximum(own, other)).mean()

    table = [(i, int(c), *map(float, p)) for i, (c, p) in enumerate(zip(labels, x))]
    points = spark.createDataFrame(table, ["customer_id", "cluster", *segmentation.Z_COLUMNS])
    got = segmentation.silhouette(points).first()
    assert got["clusters"] == 4
    assert got["silhouette"] == pytest.approx(exact, rel=0.03)


def test_silhouette_of_odd_clusterings(spark):
    columns = "cluster int, x double"
    one_cluster = spark.createDataFrame([(0, 1.0), (0, 2.0)], columns)
    same_place = spark.createDataFrame([(0, 1.0), (0, 1.0), (1, 1.0), (1, 1.0)], columns)
    assert segmentation.silhouette(one_cluster, ["x"]).first()["silhouette"] == 0
    assert segmentation.silhouette(same_place, ["x"]).first()["silhouette"] == 0
    assert segmentation.silhouette(one_cluster.limit(0), ["x"]).first()["silhouette"] is None


def test_saved_segmentation_model_scores_the_same(spark, blobs, tmp_path):
    logs = blobs.select(
        "customer_id",
        F.col("z_recency").alias("log_recency"),
        F.col("z_frequency").alias("log_frequency"),
        F.col("z_monetary").alias("log_monetary"),
    )
    fit = segmentation.kmeans_clusters(segmentation.standardize(logs), k=3, starts=2, max_iter=50)
    model = segmentation.segmentation_model(logs, fit)
    path = str(tmp_path / "segmentation")
    model.write().save(path)
    reloaded = PipelineModel.load(path).transform(logs).select("customer_id", "cluster")
    original = fit.assignments.select("customer_id", F.col("cluster").alias("fit_cluster"))
    joined = reloaded.join(original, "customer_id")
    assert joined.count() == logs.count()
    assert joined.where(F.col("cluster") != F.col("fit_cluster")).count() == 0
