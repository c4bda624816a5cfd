"""Chance that a customer stops buying, learned from earlier behaviour only.

Time is cut into periods of ninety days. Features at a snapshot come from the lines before
it, the label from the period after it. A model for one snapshot learns from the labels of
the periods that had ended by then.
"""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators import rfm
from tillroll.operators.churn import train_churn_model
from tillroll.session import side_by_side, stored

FEATURES = ["idle", "active_days", "spend", "tenure", "recent_days", "year_days", "year_spend", "gap", "idle_gaps"]


def _at(time: dt.datetime) -> Column:
    return F.lit(str(time)).cast("timestamp_ntz")


def _days(start: Column, end: Column) -> Column:
    """Days between two times, as a fraction."""
    return (F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))) / 86_400_000_000


def behaviour(days: DataFrame, snapshot: dt.datetime, period: dt.timedelta) -> DataFrame:
    """Features of every customer with a purchase before ``snapshot``, and ``churned``, 1 if
    none followed within the period after it. ``days`` has one row a customer and day with a
    purchase, with its ``first`` and ``last`` time and the ``revenue``; no day spans a snapshot."""

    before = F.col("last") < _at(snapshot)
    recent, year = (before & (F.col("last") >= _at(snapshot - back)) for back in (period, dt.timedelta(days=365)))
    after = ~before & (F.col("first") < _at(snapshot + period))
    known = days.groupBy("customer_id").agg(
        _days(F.max(F.when(before, F.col("last"))), _at(snapshot)).alias("idle"), F.count_if(before).alias("active_days"),
        F.sum(F.when(before, F.col("revenue"))).alias("spend"), _days(F.min("first"), _at(snapshot)).alias("tenure"),
        F.count_if(recent).alias("recent_days"), F.count_if(year).alias("year_days"),
        F.sum(F.when(year, F.col("revenue"))).alias("year_spend"), (F.count_if(after) == 0).cast("int").alias("churned"),
    ).where("active_days > 0")
    gap = (F.col("tenure") - F.col("idle")) / F.greatest(F.col("active_days") - 1, F.lit(1))
    known = known.withColumns({"gap": gap, "idle_gaps": F.col("idle") / (gap + 7)})
    return known.select(
        "customer_id", *[F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))).alias(c) for c in FEATURES],
        "churned",
    )


def _scored(train: DataFrame, rows: DataFrame, **params) -> DataFrame:
    """Rows with ``churn_probability``; the training share of churned customers if all agree."""
    share = train.agg(F.avg("churned")).first()[0]
    if share in (None, 0.0, 1.0):
        return rows.withColumn("churn_probability", F.lit(0.5 if share is None else share))
    return train_churn_model(train, FEATURES, **params).score(rows)


def churn_forecast(identified: DataFrame, period_days: int = 90, lessons: int = 3, **params) -> DataFrame:
    """``as_of``, ``customer_id``, ``churned`` and ``churn_probability`` at two snapshots.

    The later one is a day after the last sale, where ``churned`` is not known yet; the other
    lies a period earlier and shows how well the forecast does. Each model learns from the
    ``lessons`` periods before its snapshot. ``params`` go to the classifier.
    """
    snapshot = rfm.default_snapshot(identified).first()["snapshot"]
    period = dt.timedelta(days=period_days)
    snapshot = snapshot or dt.datetime(1970, 1, 1)
    # Days end at the snapshot's time of day, so that none lies on both sides of it.
    day = F.ceil(_days(F.col("invoice_ts"), _at(snapshot)))
    days = stored(
        identified.groupBy("customer_id", day.alias("day")).agg(
            F.min("invoice_ts").alias("first"), F.max("invoice_ts").alias("last"), F.sum("line_revenue").cast("double").alias("revenue")
        ).drop("day"),
        "purchase-days",
    )
    past = [behaviour(days, snapshot - k * period, period) for k in range(lessons + 2)]

    def forecast(back: int) -> DataFrame:
        train = stored(reduce(DataFrame.unionByName, past[back + 1 : back + 1 + lessons]), "churn-lessons")
        known = F.col("churned") if back else F.lit(None).cast("int")
        return _scored(train, past[back], **params).select(
            _at(snapshot - back * period).alias("as_of"), "customer_id", known.alias("churned"), "churn_probability"
        )

    test, future = side_by_side([partial(forecast, 1), partial(forecast, 0)])
    return test.unionByName(future)
