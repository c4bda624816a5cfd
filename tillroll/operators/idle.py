"""How likely customers are to return after a number of days without a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def return_curve(identified: DataFrame, ahead: int = 90) -> DataFrame:
    """One row per number of idle days, from 1 to the longest gap between purchases.

    Every purchase date of a customer starts a gap, closed by their next purchase date or
    open until the last date of the table. ``still_idle`` is the Kaplan-Meier estimate of
    the share of gaps that outlast a day count, and ``return_chance`` the chance of a
    purchase in the ``ahead`` days after it, null where the curve does not reach that far.
    """
    dates = identified.select("customer_id", F.to_date("invoice_ts").alias("day")).distinct()
    end = dates.agg(F.max("day").alias("end"))
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    lengths = (
        dates.withColumn("next", following)
        .crossJoin(F.broadcast(end))
        .groupBy(F.date_diff(F.coalesce("next", "end"), "day").alias("days"))
        .agg(F.count("*").alias("gaps"), F.count("next").alias("returned"))
        .where("days > 0")
    )
    # One row a day of the time span from here on, so the windows below stay small.
    longest = lengths.agg(F.max("days").alias("longest")).where("longest > 0")
    every = longest.select(F.explode(F.sequence(F.lit(1), "longest")).alias("days"))
    onwards = Window.orderBy(F.col("days").desc())
    curve = (
        every.join(lengths, "days", "left")
        .select("days", F.coalesce("returned", F.lit(0)).alias("returned"), F.sum("gaps").over(onwards).alias("idle"))
        .withColumn("still_idle", F.product(1 - F.col("returned") / F.col("idle")).over(Window.orderBy("days")))
    )
    later = F.lead("still_idle", ahead).over(Window.orderBy("days"))
    return curve.select(
        "days", "idle", "returned", "still_idle", (1 - F.try_divide(later, "still_idle")).alias("return_chance")
    )
