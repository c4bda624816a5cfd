"""What a marketing campaign changed, measured against customers it left out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Z95 = 1.959964


def campaign_metrics(identified: DataFrame, audience: DataFrame, start: DataFrame, days: int = 90) -> DataFrame:
    """Two rows per customer of the audience: ``revenue`` and ``bought`` (1 or 0) since the
    campaign's start as ``value``, and over the ``days`` before it as ``before``.

    ``start`` is one row with the time ``start``. The columns of ``audience``, which has one
    row per ``customer_id``, are kept.
    """
    length = F.expr(f"INTERVAL {days * 24} HOURS")
    lines = identified.crossJoin(F.broadcast(start)).where(F.col("invoice_ts") >= F.col("start") - length)
    since = F.col("invoice_ts") >= F.col("start")

    def both(name: str, during: Column) -> list[Column]:
        spent = F.coalesce(F.sum(F.when(during, F.col("line_revenue"))).cast("double"), F.lit(0.0))
        return [spent.alias(f"revenue_{name}"), F.max(during.cast("double")).alias(f"bought_{name}")]

    spending = lines.groupBy("customer_id").agg(*both("since", since), *both("before", ~since))
    metrics = F.explode(F.array(*[
        F.struct(
            F.lit(m).alias("metric"),
            F.coalesce(f"{m}_since", F.lit(0.0)).alias("value"),
            F.coalesce(f"{m}_before", F.lit(0.0)).alias("before"),
        )
        for m in ("revenue", "bought")
    ]))
    joined = audience.join(spending, "customer_id", "left").select(*[audience[c] for c in audience.columns], metrics.alias("m"))
    return joined.select(*audience.columns, "m.*")


def campaign_lift(metrics: DataFrame) -> DataFrame:
    """Lift of the treated over the control customers with its 95% interval, per segment
    and metric, and over ``All`` segments.

    ``metrics`` has ``segment``, ``treated`` (boolean), ``metric``, ``value`` and ``before``.
    What a customer's earlier behaviour predicts is taken off first, which narrows the
    interval without moving the expected lift. An arm of fewer than two customers gives
    nulls. Everything comes from one pass of mergeable sums.
    """
    value, before, treated = F.col("value"), F.col("before"), F.col("treated")

    def arm(name: str, chosen: Column) -> list[Column]:
        own = F.when(chosen, value)
        earlier = F.when(chosen, before)
        return [
            F.count(own).alias(name), F.avg(own).alias(f"{name}_value"), F.avg(earlier).alias(f"{name}_before"),
            F.var_samp(own).alias(f"{name}_var"), F.var_samp(earlier).alias(f"{name}_var_before"),
            F.covar_samp(own, earlier).alias(f"{name}_cov"),
        ]

    sums = (
        metrics.withColumn("segment", F.explode(F.array("segment", F.lit("All"))))
        .groupBy("segment", "metric")
        .agg(F.covar_pop(value, before).alias("cov"), F.var_pop(before).alias("var"), *arm("treated", treated), *arm("control", ~treated))
        .withColumn("slope", F.when(F.col("var") > 0, F.try_divide("cov", "var")).otherwise(0.0))
    )

    def mean(name: str) -> Column:
        return F.col(f"{name}_value") - F.col("slope") * F.col(f"{name}_before")

    def error(name: str) -> Column:
        """Squared standard error of an arm's adjusted mean."""
        slope = F.col("slope")
        spread = F.col(f"{name}_var") + slope * slope * F.col(f"{name}_var_before") - 2 * slope * F.col(f"{name}_cov")
        return F.greatest(spread, F.lit(0.0)) / F.col(name)

    enough = (F.col("treated") > 1) & (F.col("control") > 1)
    lift = F.when(enough, mean("treated") - mean("control"))
    reach = Z95 * F.sqrt(F.when(enough, error("treated") + error("control")))
    return sums.select(
        "segment", "metric", "treated", "control", lift.alias("lift"), (lift - reach).alias("lower"), (lift + reach).alias("upper")
    )
