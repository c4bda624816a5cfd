"""Approximate nearest neighbours by cosine, with cross-polytope hashing.

A pseudo-random rotation (three rounds of sign flips and a fast Hadamard transform) takes
each unit vector near some signed axis; the nearest one is its bucket. Several rotations
give several tables. A query looks into the buckets of its nearest axes in every table,
and what it finds there is ranked by the exact cosine of the original vectors.

As a table grows, further rotations divide its buckets, so that each holds about as many
vectors as before. Queries then look into more buckets, by the square root of that growth,
which keeps neighbours with a cosine above a third in reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import stored

#: Most vectors of a bucket that one task compares at once; fuller buckets are split.
BLOCK = 8192
#: Vectors that a bucket holds on average before further rotations divide it.
BUCKET = 2048
#: Most buckets whose sizes are broadcast; more are joined.
_FEW_BUCKETS = 100_000
_QUERIES_AT_ONCE = 256


def _rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """Unit vectors after the table's pseudo-random rotation, padded to a power of two."""
    width = 1 << max(vectors.shape[1] - 1, 1).bit_length()
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, width))
    out = np.zeros((len(vectors), width))
    out[:, : vectors.shape[1]] = vectors
    for flip in signs:
        out *= flip
        step = 1
        while step < width:
            pairs = out.reshape(len(out), -1, 2, step)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(out), width)
            step *= 2
        out /= np.sqrt(width)
    return out


def _nearest_buckets(vectors: np.ndarray, table: int, probes: int, divided: int) -> np.ndarray:
    """Numbers of the ``probes`` buckets nearest to each unit vector, nearest first.

    A bucket is a signed axis of one rotation and, if buckets are ``divided`` in halves
    that often, of further rotations, the last of them over fewer axes.
    """
    most = int(vectors.shape[1] - 1 or 1).bit_length() + 1
    bits = [most] + [min(most, divided - i) for i in range(0, divided, most)]
    numbers, gaps = np.zeros((len(vectors), 1), np.int64), np.zeros((len(vectors), 1))
    for i, own in enumerate(bits):
        turned = _rotated(vectors, table + 1000 * i)[:, : 1 << (own - 1)]
        both = np.concatenate([-turned, turned], axis=1)
        off = (both.max(1, keepdims=True) - both) ** 2
        near = np.argsort(off, axis=1, kind="stable")[:, :probes]
        gaps = (gaps[:, :, None] + np.take_along_axis(off, near, 1)[:, None]).reshape(len(vectors), -1)
        numbers = ((numbers[:, :, None] << own) + near[:, None]).reshape(len(vectors), -1)
        best = np.argsort(gaps, axis=1, kind="stable")[:, :probes]
        gaps, numbers = np.take_along_axis(gaps, best, 1), np.take_along_axis(numbers, best, 1)
    return numbers


def _buckets(vector: Column, tables: int, probes: int | None, rows: int, bucket: int = BUCKET) -> Column:
    """For each table, the buckets nearest to the vector: its own, or with ``probes`` that
    many, and more where a table of ``rows`` vectors has its buckets divided."""

    @F.pandas_udf("array<struct<table:int,axis:long>>")
    def nearest(vectors: pd.Series) -> pd.Series:
        found: list[list[dict]] = [[] for _ in vectors]
        lengths = vectors.map(len).to_numpy()
        for length in np.unique(lengths):
            axes = 2 << max(int(length) - 1, 1).bit_length()
            divided = max(int(np.ceil(np.log2(max(rows, 1) / (bucket * axes)))), 0)
            looked = int(np.ceil(probes * 2 ** (divided / 2))) if probes else 1
            at = np.flatnonzero(lengths == length)
            step = max((1 << 22) // looked**2, 1)
            for some in (at[lo : lo + step] for lo in range(0, len(at), step)):
                own = np.stack([np.asarray(vectors.iloc[i], float) for i in some])
                own /= np.abs(own).max(1, keepdims=True)
                own /= np.linalg.norm(own, axis=1, keepdims=True)
                for table in range(tables):
                    for i, numbers in zip(some, _nearest_buckets(own, table, looked, divided)):
                        # Vectors of different lengths never meet in a bucket.
                        found[i] += [{"table": table, "axis": (int(length) << 40) + int(n)} for n in numbers]
        return pd.Series(found, dtype=object)

    return nearest(vector)


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each pair of rows, in double precision."""
    return (a * b).sum(1) / (np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1)))


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    id: str = "vec_id",
    vector: str = "embedding",
    neighbours: int = 5,
    tables: int = 8,
    probes: int = 10,
    bucket: int = BUCKET,
) -> DataFrame:
    """The ``neighbours`` rows of ``vectors`` nearest to each row of ``queries`` by cosine.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``, the exact
    cosine of the original vectors; equal scores go to the smaller id. A row is never its
    own neighbour. Ids are integral. Vectors that are null, zero or hold a null or
    non-finite component take no part, nor do rows without an id. Only vectors of one
    length are compared. An id may have several rows; its nearest one counts. Queries whose
    buckets hold too few rows are compared with all vectors, so fewer rows are returned only
    where there are no more.
    """
    value = F.col(vector)
    usable = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)

    def clean(rows: DataFrame) -> DataFrame:
        chosen = rows.where(F.col(id).isNotNull() & value.isNotNull()).where(usable)
        return chosen.select(F.col(id).cast("long").alias("id"), value.cast("array<double>").alias("v")).distinct()

    # Of equal vectors only the smallest ids can be among the nearest, and one of them
    # may be the query itself. Each task drops the others before the shuffle.
    order = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    distinct = clean(vectors).withColumn("n", order).where(F.col("n") <= neighbours + 1).drop("n")
    rows = vectors.count()

    def hashed(some: DataFrame, looked: int | None) -> DataFrame:
        return some.select("id", "v", F.inline(_buckets(F.col("v"), tables, looked, rows, bucket)))

    table = stored(hashed(distinct, None), "hashed-vectors")
    asked = stored(hashed(clean(queries), probes), "hashed-queries")
    few = tables * rows <= bucket * _FEW_BUCKETS

    found = stored(_ranked(table, asked, neighbours, few), "nearest-in-buckets")
    full = found.where(F.col("rank") == neighbours).select(F.col("query_id").alias("id"))

    def whole(rows: DataFrame) -> DataFrame:
        """Each vector once, in one bucket with all others of its length."""
        once = rows.where("table = 0").select("id", "v").distinct()
        return once.withColumns({"table": F.lit(-1), "axis": F.size("v")})

    short = stored(whole(asked.join(full, "id", "left_anti")), "short-of-neighbours")
    if not short.isEmpty():
        kept = found.join(full, found["query_id"] == full["id"], "left_semi")
        found = kept.unionByName(_ranked(whole(table), short, neighbours))
    return found.select("query_id", "rank", F.col("neighbour").alias(id), "score")


def _ranked(table: DataFrame, asked: DataFrame, neighbours: int, few: bool = True) -> DataFrame:
    """``query_id``, ``rank``, ``neighbour`` and ``score`` of the nearest rows of ``table``
    that share a bucket with a row of ``asked``. ``few`` buckets have their sizes broadcast."""

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        sizes = rows.groupBy("table", "axis").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
        return sizes

    split = blocks(table, "table_blocks").join(blocks(asked, "query_blocks"), ["table", "axis"])
    split = F.broadcast(split) if few else split

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """A block number of the row's own, and a copy for every block of the other side."""
        spread = rows.join(split, ["table", "axis"]).withColumn(own, F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
        return spread.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))

    keys = ["table", "axis", "table_blocks", "query_blocks"]

    def compared(near: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "id": [], "score": []})]
        if len(near) and len(own):
            found += _best(near["id"].to_numpy(), np.stack(near["v"]), own, neighbours)
        return pd.concat(found).astype({"query_id": "int64", "id": "int64", "score": float})

    matched = (
        dealt(table, "table_blocks", "query_blocks").groupBy(*keys)
        .cogroup(dealt(asked, "query_blocks", "table_blocks").groupBy(*keys))
        .applyInPandas(compared, "query_id long, id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = matched.groupBy("query_id", "id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= neighbours).select("query_id", "rank", F.col("id").alias("neighbour"), "score")


def _best(ids: np.ndarray, near: np.ndarray, own: pd.DataFrame, neighbours: int) -> Iterator[pd.DataFrame]:
    """The nearest ids of one block for each query, with exact cosines."""
    order = np.argsort(ids, kind="stable")
    ids, near = ids[order], near[order]
    firsts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    unit = near / np.sqrt((near * near).sum(1))[:, None]
    for lo in range(0, len(own), _QUERIES_AT_ONCE):
        part = own.iloc[lo : lo + _QUERIES_AT_ONCE]
        asked, asker = np.stack(part["v"]), part["id"].to_numpy()
        rough = (asked / np.sqrt((asked * asked).sum(1))[:, None]) @ unit.T
        rough[asker[:, None] == ids[None, :]] = -np.inf
        # Rounding may part equal scores, so all within its reach of the last place stay.
        by_id = rough if len(firsts) == len(ids) else np.maximum.reduceat(rough, firsts, axis=1)
        last = np.sort(by_id, axis=1)[:, -min(neighbours, len(firsts)) :][:, :1]
        q, c = np.nonzero((rough >= last - 1e-12) & (rough > -np.inf))
        found = pd.DataFrame({"query_id": asker[q], "id": ids[c], "score": _cosines(asked[q], near[c])})
        found = found.sort_values(["query_id", "score", "id"], ascending=[True, False, True])
        yield found.drop_duplicates(["query_id", "id"]).groupby("query_id").head(neighbours)
