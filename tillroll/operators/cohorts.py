"""How customers who started in the same month go on buying."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.sales import month_of
from tillroll.schema import MONEY


def cohort_retention(identified: DataFrame) -> DataFrame:
    """One row per cohort and month, from the cohort's own month to the last with sales.

    A cohort is the customers whose first purchase fell in one month. ``active`` of them
    bought in the month, ``retention`` is their share, and ``spend_to_date`` is what the
    cohort has spent by the month's end per customer. Months without a purchase count too.
    """
    months = identified.groupBy("customer_id", month_of(F.col("invoice_ts")).alias("month")).agg(
        F.sum("line_revenue").cast(MONEY).alias("revenue")
    )
    joined = months.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    # One row per pair of months from here on.
    active = joined.groupBy("cohort", "month").agg(
        F.count("*").alias("active"), F.sum("revenue").cast(MONEY).alias("revenue")
    )
    end = active.agg(F.max("month").alias("end"))
    sizes = active.where("month = cohort").select("cohort", F.col("active").alias("customers"))
    every = sizes.crossJoin(F.broadcast(end)).select(
        "cohort", F.explode(F.sequence("cohort", "end", F.expr("INTERVAL 1 MONTH"))).alias("month"), "customers"
    )
    so_far = F.sum("revenue").over(Window.partitionBy("cohort").orderBy("month"))
    return (
        every.join(active, ["cohort", "month"], "left")
        .withColumns({"active": F.coalesce("active", F.lit(0)), "revenue": F.coalesce("revenue", F.lit(0)).cast(MONEY)})
        .select(
            "cohort", "month", "customers", "active", (F.col("active") / F.col("customers")).alias("retention"),
            "revenue", (so_far.cast("double") / F.col("customers")).alias("spend_to_date"),
        )
    )
