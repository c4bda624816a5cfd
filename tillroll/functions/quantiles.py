"""Exact quantiles with linear interpolation between order statistics.

The q quantile of n sorted values sits at position ``(n - 1) * q``; the result is
the value at the position's floor plus the fraction of the gap to the value at
its ceiling. This is pandas' and NumPy's default and Spark's ``percentile``.

* ``bounded_quantiles`` uses Spark's exact ``percentile``. Its buffer holds one
  count per distinct value, so it suits columns with a bounded domain such as
  prices in cents or whole days.
* ``exact_quantiles`` works for any number of distinct values: it finds the two
  order statistics of each quantile by counting (:mod:`tillroll.functions.selection`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.selection import quantile_ranks, rows_at


def bounded_quantiles(
    df: DataFrame, value: str | Column, probs: Mapping[str, float], keys: Sequence[str] = ()
) -> DataFrame:
    """One row per key with a double column per named probability."""
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    aggs = [F.percentile(v, F.lit(p)).alias(name) for name, p in probs.items()]
    if keys:
        return df.groupBy(*keys).agg(*aggs)
    return df.agg(*aggs)


def exact_quantiles(
    df: DataFrame, value: str, probs: Mapping[str, float], keys: Sequence[str] = (), count_col: str | None = "n"
) -> DataFrame:
    """One row per key (or one row) with ``count_col`` and a double column per
    named probability; nulls are ignored. Groups must be few."""
    keys = list(keys)
    found = rows_at(df, [value], quantile_ranks(probs), keys)
    if not keys and not found:
        found = {(): (0, {})}
    rows = []
    for key, (n, at) in found.items():
        row = [*key, n]
        for p in probs.values():
            low = int((n - 1) * p)
            if low not in at:
                row.append(None)
                continue
            a = float(at[low][0])
            b = float(at[low + 1][0]) if low + 1 in at else a
            row.append(a + (b - a) * ((n - 1) * p - low))
        rows.append(tuple(row))
    name = count_col or "_n"
    schema = T.StructType([
        *[df.schema[k] for k in keys], T.StructField(name, T.LongType()), *[T.StructField(c, T.DoubleType()) for c in probs]
    ])
    table = df.sparkSession.createDataFrame(rows, schema)
    return table if count_col else table.drop(name)
