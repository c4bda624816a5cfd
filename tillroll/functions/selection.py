"""Rows at given ranks of an order, found without sorting.

A counting pass splits the range of values that holds a wanted rank into equal cells and
returns each cell's count and extremes. The cell with the rank becomes the next range, so a
few passes suffice however many rows there are, and only counts reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Cells of a range. One with no more rows than this is counted by value, which ends the search.
CELLS = 2000


@dataclass
class _Range:
    """Values from ``lo`` to ``hi`` of one group: rows before them, rows in them, ranks sought."""

    key: tuple
    lo: Any
    hi: Any
    before: int
    rows: int
    ranks: list[int]
    by_value: bool = False


def _part(value: Column) -> Column:
    """How far a value lies from its range's start, as a share of the range."""

    def apart(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_subtract(a, b).cast("double"), a.cast("double") - b.cast("double"))

    return F.try_divide(apart(value, F.col("_lo")), apart(F.col("_hi"), F.col("_lo")))


def _table(df: DataFrame, rows: Sequence[tuple], schema: T.StructType) -> DataFrame:
    """A few rows as literals, which need no Python worker."""
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema)]) for row in rows]
    return df.sparkSession.range(0, 1, 1, 1).select(F.inline(F.array(*structs)))


def _counted(df: DataFrame, keys: Sequence[str], column: str, ranges: Sequence[_Range]) -> dict[int, list]:
    kind = df.schema[column].dataType
    fields = [T.StructField(f"_key{i}", df.schema[k].dataType) for i, k in enumerate(keys)]
    schema = T.StructType([
        T.StructField("_range", T.IntegerType()), T.StructField("_lo", kind), T.StructField("_hi", kind),
        T.StructField("_by_value", T.BooleanType()), *fields,
    ])
    table = _table(df, [(i, r.lo, r.hi, r.by_value or r.rows <= CELLS, *r.key) for i, r in enumerate(ranges)], schema)
    inside = F.col(column).between(F.col("_lo"), F.col("_hi"))
    for i, k in enumerate(keys):
        inside &= F.col(k).eqNullSafe(F.col(f"_key{i}"))
    # At most one range for each rank sought.
    cells = (
        df.join(F.broadcast(table), inside)
        .groupBy(
            "_range", F.when(F.col("_by_value"), F.col(column)).alias("_value"),
            F.when(~F.col("_by_value"), F.floor(_part(F.col(column)) * CELLS)).alias("_cell"),
        )
        .agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("lo"), F.max(column).alias("hi"))
    )
    found: dict[int, list] = {}
    for r in cells.select("_range", "n", "lo", "hi").collect():
        found.setdefault(r["_range"], []).append((r["lo"], r["hi"], r["n"]))
    return found


def _values_at(df: DataFrame, keys: Sequence[str], column: str, wanted: Iterable[_Range]) -> dict[tuple, dict[int, tuple]]:
    """Per key and rank: the value there, the rows before that value and the rows with it."""
    found: dict[tuple, dict[int, tuple]] = {}
    ranges = list(wanted)
    while ranges:
        narrower = []
        open_ = [r for r in ranges if r.lo != r.hi]
        for r in ranges:
            if r.lo == r.hi:
                found.setdefault(r.key, {}).update({rank: (r.lo, r.before, r.rows) for rank in r.ranks})
        counted = _counted(df, keys, column, open_) if open_ else {}
        for i, r in enumerate(open_):
            before = r.before
            for lo, hi, n in sorted(counted[i]):
                ranks = [rank for rank in r.ranks if before <= rank < before + n]
                if ranks:
                    # Without progress, as between neighbouring floats, values are counted singly.
                    narrower.append(_Range(r.key, lo, hi, before, n, ranks, (lo, hi) == (r.lo, r.hi)))
                before += n
        ranges = narrower
    return found


def rows_at(
    df: DataFrame, order: Sequence[str], ranks: Callable[[int], Iterable[int]], keys: Sequence[str] = ()
) -> dict[tuple, tuple[int, dict[int, tuple]]]:
    """Per group of ``keys``: its number of rows, and the ``order`` values of the rows at some ranks.

    ``ranks`` gives the ranks wanted, from 0, for a number of rows; others than 0 to n - 1 are
    left out. The columns of ``order`` are numbers, compared one after the other; rows with a
    null in the first are ignored. Groups must be few, as each has a row on the driver, and
    ``df`` is read several times, so it should be stored.
    """
    keys, first = list(keys), order[0]
    df = df.select(*keys, *order).where(F.col(first).isNotNull())
    ends = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min(first).alias("_lo"), F.max(first).alias("_hi"))
    totals, wanted = {}, []
    for row in ends.collect():
        key, n = tuple(row[k] for k in keys), row["_n"]
        totals[key] = n
        inside = sorted({r for r in ranks(n) if 0 <= r < n})
        if inside:
            wanted.append(_Range(key, row["_lo"], row["_hi"], 0, n, inside))
    at = _values_at(df, keys, first, wanted)
    found = {key: {rank: ((v,), before, n) for rank, (v, before, n) in ranks.items()} for key, ranks in at.items()}
    for depth, column in enumerate(order[1:], 1):
        # Among rows equal so far, the rank left over decides on the next column.
        tied: dict[tuple, list[int]] = {}
        for key, own in found.items():
            for rank, (values, before, _) in own.items():
                tied.setdefault((*key, *values), []).append(rank - before)
        upper = [*keys, *order[:depth]]
        if not tied:
            break
        table = _table(df, list(tied), df.select(*upper).schema).select(*[F.col(c).alias(f"_tied{i}") for i, c in enumerate(upper)])
        same = F.lit(True)
        for i, c in enumerate(upper):
            same &= F.col(c).eqNullSafe(F.col(f"_tied{i}"))
        rows = df.join(F.broadcast(table), same, "left_semi")
        bounds = rows.groupBy(*upper).agg(F.count(F.lit(1)).alias("_n"), F.min(column).alias("_lo"), F.max(column).alias("_hi"))
        starts = []
        for row in bounds.collect():
            key = tuple(row[c] for c in upper)
            starts.append(_Range(key, row["_lo"], row["_hi"], 0, row["_n"], sorted(set(tied[key]))))
        at = _values_at(rows, upper, column, starts)
        for key, own in found.items():
            for rank, (values, before, _) in own.items():
                value, inner, n = at[*key, *values][rank - before]
                own[rank] = (*values, value), before + inner, n
    return {key: (n, {r: v for r, (v, _, _) in found.get(key, {}).items()}) for key, n in totals.items()}


def after(columns: Sequence[str], values: Sequence[Any], or_equal: bool = False) -> Column:
    """Whether a row comes after the given values in the order of the columns."""
    rest = F.lit(or_equal)
    for column, value in reversed(list(zip(columns, values))):
        rest = (F.col(column) > F.lit(value)) | ((F.col(column) == F.lit(value)) & rest)
    return rest


def quantile_ranks(probs: Mapping[str, float]) -> Callable[[int], list[int]]:
    """The two ranks on either side of each quantile."""
    return lambda n: [r for p in probs.values() for r in (int((n - 1) * p), int((n - 1) * p) + 1)]
