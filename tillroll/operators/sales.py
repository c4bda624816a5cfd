"""Sales analysis: revenue over time, baskets, weekly rhythm, returns, products
and countries.

Operators read identified sales (clean lines of known customers) unless noted.
Series operators take optional ``keys`` (such as ``["country"]``), so one call
computes every key's series in the same grouped aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.schema import MONEY
from tillroll.functions.quantiles import exact_quantiles
from tillroll.functions.stats import round_half_away
from tillroll.session import stored

HOURS = list(range(24))
# English day names, Monday first, as written in the weekday grid.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def month_of(ts: Column) -> Column:
    return F.trunc(F.to_date(ts), "month")


def monthly_revenue(identified: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Revenue per calendar month with sales (and per key)."""
    return identified.groupBy(*keys, month_of(F.col("invoice_ts")).alias("month")).agg(
        F.sum("line_revenue").cast(MONEY).alias("revenue")
    )


def revenue_kpis(monthly: DataFrame) -> DataFrame:
    """Total, months, mean per month, peak revenue and peak month (earliest on a tie)."""
    return monthly.agg(
        F.sum("revenue").cast(MONEY).alias("total_revenue"),
        F.count(F.lit(1)).cast("long").alias("months"),
        F.max("revenue").cast(MONEY).alias("peak_revenue"),
        F.min_by("month", F.struct((-F.col("revenue")).alias("r"), F.col("month").alias("m"))).alias("_peak"),
    ).select(
        "total_revenue",
        "months",
        (F.col("total_revenue").cast("double") / F.col("months").cast("double")).alias("mean_monthly_revenue"),
        "peak_revenue",
        F.date_format("_peak", "yyyy-MM").alias("peak_month"),
    )


def yoy_growth(identified: DataFrame) -> DataFrame:
    """Percent change between the last two calendar years with sales.

    The yearly table has one row per year, so ordering it in one task is bounded.
    """
    yearly = identified.groupBy(F.year("invoice_ts").alias("year")).agg(
        F.sum("line_revenue").cast(MONEY).alias("revenue")
    )
    w = Window.orderBy(F.col("year").desc())
    top2 = yearly.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= 2)
    row = top2.agg(
        F.max(F.when(F.col("_pos") == 2, F.col("year"))).cast("int").alias("prev_year"),
        F.max(F.when(F.col("_pos") == 1, F.col("year"))).cast("int").alias("last_year"),
        F.max(F.when(F.col("_pos") == 2, F.col("revenue"))).cast(MONEY).alias("prev_revenue"),
        F.max(F.when(F.col("_pos") == 1, F.col("revenue"))).cast(MONEY).alias("last_revenue"),
    )
    prev = F.col("prev_revenue").cast("double")
    last = F.col("last_revenue").cast("double")
    growth = F.when(prev != 0, round_half_away(F.lit(100.0) * (last - prev) / prev, 1))
    return row.withColumn("growth_pct", growth)


# ---------------------------------------------------------------- baskets


def invoice_baskets(identified: DataFrame) -> DataFrame:
    """Per non-null invoice: value, total quantity and distinct stock codes."""
    return (
        identified.where(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(
            F.sum("line_revenue").cast(MONEY).alias("total_revenue"),
            F.sum("quantity").cast("long").alias("total_qty"),
            F.count_distinct("stock_code").cast("long").alias("num_items"),
        )
    )


def basket_stats(baskets: DataFrame) -> DataFrame:
    """Count, median and mean value, median quantity and median distinct products.

    Basket values have as many distinct values as invoices, so their median
    is found by counting; quantities and item counts
    have a bounded domain and use Spark's exact percentile.
    """
    baskets = stored(baskets, "baskets")
    value = exact_quantiles(baskets, "total_revenue", {"median_value": 0.5}, count_col="baskets")
    rest = baskets.agg(
        (F.sum("total_revenue").cast("double") / F.count(F.lit(1)).cast("double")).alias("mean_value"),
        F.percentile(F.col("total_qty").cast("double"), F.lit(0.5)).alias("median_qty"),
        F.percentile(F.col("num_items").cast("double"), F.lit(0.5)).alias("median_items"),
    )
    # Both sides are single rows.
    return value.crossJoin(F.broadcast(rest)).select(
        "baskets", "median_value", "mean_value", "median_qty", "median_items"
    )


BASKET_MEASURES = ["total_revenue", "total_qty", "num_items"]


def _bin_of(v: Column, lo: Column, w: Column, bins: int) -> Column:
    """Bin i holds [lo + (i - 1) w, lo + i w); the last bin also holds hi.
    The floor estimate is corrected against the exact edges."""
    b0 = F.least(F.greatest(F.floor((v - lo) / w) + 1, F.lit(1)), F.lit(bins))
    down = F.when((b0 > 1) & (v < lo + (b0 - 1) * w), 1).otherwise(0)
    up = F.when((b0 < bins) & (v >= lo + b0 * w), 1).otherwise(0)
    return (b0 - down + up).cast("int")


def basket_histogram(baskets: DataFrame, bins: int = 40, clip_quantile: float = 0.99) -> DataFrame:
    """Forty equal bins per measure after clipping at its 99th percentile, with
    the clipped median. Empty bins appear with zero baskets."""
    long = baskets.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                    for m in BASKET_MEASURES
                ]
            )
        ).alias("_m")
    ).select("_m.measure", "_m.value")
    long = stored(long, "basket-measures")
    caps = exact_quantiles(long, "value", {"cap": clip_quantile}, keys=["measure"], count_col=None)
    clipped = stored(long.join(F.broadcast(caps), "measure").select(
        "measure", F.least(F.col("value"), F.col("cap")).alias("value")
    ), "clipped-measures")
    ranges = clipped.groupBy("measure").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    ranges = ranges.select(
        "measure",
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("lo"),
        F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    medians = exact_quantiles(clipped, "value", {"clipped_median": 0.5}, keys=["measure"], count_col=None)
    # Three measures: every per-measure table is bounded at three rows.
    counts = (
        clipped.join(F.broadcast(ranges), "measure")
        .select("measure", _bin_of(F.col("value"), F.col("lo"), F.col("w"), bins).alias("bin"))
        .groupBy("measure", "bin")
        .agg(F.count(F.lit(1)).cast("long").alias("baskets"))
    )
    spine = ranges.crossJoin(
        baskets.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    )
    return (
        spine.join(counts, ["measure", "bin"], "left")
        .join(F.broadcast(medians), "measure")
        .select(
            "measure",
            "bin",
            (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_start"),
            (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_end"),
            F.coalesce(F.col("baskets"), F.lit(0)).cast("long").alias("baskets"),
            "clipped_median",
        )
    )


# ---------------------------------------------------------------- weekly rhythm


def weekday_hour_pivot(identified: DataFrame) -> DataFrame:
    """Line counts by weekday (Monday first) and hour, all 7 x 24 cells filled.

    Lines are counted per (day, hour) first, so the pivot runs on 168 rows.
    """
    day_index = ((F.dayofweek("invoice_ts") + 5) % 7 + 1).cast("int")
    counts = identified.groupBy(day_index.alias("day_index"), F.hour("invoice_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    grid = counts.groupBy("day_index").pivot("hour", HOURS).agg(F.sum("lines"))
    spark = identified.sparkSession
    days = spark.createDataFrame([(i + 1, name) for i, name in enumerate(WEEKDAYS)], "day_index int, weekday string")
    out = days.join(grid, "day_index", "left")
    return out.select(
        "weekday",
        "day_index",
        *[F.coalesce(F.col(str(h)), F.lit(0)).cast("long").alias(f"h{h:02d}") for h in HOURS],
    )


# ---------------------------------------------------------------- returns


def monthly_return_rate(returns: DataFrame, identified: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Returned value as a percent of identified revenue per month (and key).

    Both sides are aggregated before the join, so the join sees one row per
    month and key. Months on one side only drop out.
    """
    ret = returns
    sales = identified
    for k in keys:
        ret = ret.where(F.col(k).isNotNull())
        sales = sales.where(F.col(k).isNotNull())
    ret_m = ret.groupBy(*keys, month_of(F.col("invoice_ts")).alias("month")).agg(
        F.sum((F.abs(F.col("quantity")) * F.col("unit_price")).cast(MONEY)).cast(MONEY).alias("return_value")
    )
    sales_m = monthly_revenue(sales, keys).withColumnRenamed("revenue", "sales_revenue")
    joined = sales_m.join(ret_m, [*keys, "month"], "inner")
    rate = F.try_divide(
        F.lit(100.0) * F.col("return_value").cast("double"), F.col("sales_revenue").cast("double")
    )
    rate = F.when(F.col("sales_revenue") != 0, rate)
    return joined.select(*keys, "month", "sales_revenue", "return_value", rate.alias("return_rate"))


def return_rate_kpis(rates: DataFrame) -> DataFrame:
    """Months with a rate, and the unweighted mean and maximum rate."""
    valid = rates.where(F.col("return_rate").isNotNull())
    return valid.agg(
        F.count(F.lit(1)).cast("long").alias("months"),
        round_half_away(F.avg("return_rate"), 2).alias("mean_return_rate"),
        round_half_away(F.max("return_rate"), 2).alias("max_return_rate"),
    )


def rolling_revenue(monthly: DataFrame, keys: Sequence[str] = (), window: int = 3) -> DataFrame:
    """Mean of this month's revenue and the previous ``window - 1`` months present.

    Without keys the window runs in one task over the months, which number a
    few dozen; with keys it is partitioned by key.
    """
    w = Window.partitionBy(*keys).orderBy("month").rowsBetween(-(window - 1), 0)
    return monthly.select(
        *keys, "month", "revenue", F.avg(F.col("revenue").cast("double")).over(w).alias("rolling_mean")
    )


# ---------------------------------------------------------------- products and countries


def _top_by_revenue(identified: DataFrame, key: str, top_n: int) -> DataFrame:
    grouped = (
        identified.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.sum("line_revenue").cast(MONEY).alias("revenue"))
    )
    # A top-n report: the limit is the feature (TakeOrderedAndProject).
    top = grouped.orderBy(F.col("revenue").desc(), F.col(key).asc()).limit(top_n)
    w = Window.orderBy(F.col("revenue").desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, "revenue")


def top_products(identified: DataFrame, top_n: int = 15) -> DataFrame:
    """Top products by revenue, grouped by exact description."""
    return _top_by_revenue(identified, "description", top_n)


def top_countries(identified: DataFrame, top_n: int = 10) -> DataFrame:
    """Top countries by revenue."""
    return _top_by_revenue(identified, "country", top_n)


def pareto_products(top: DataFrame, identified: DataFrame) -> DataFrame:
    """Running revenue of the top products as a percent of all identified
    revenue, lines without a description included in the total."""
    total = identified.agg(F.sum("line_revenue").cast(MONEY).alias("_total"))
    w = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    cum = top.withColumn("cum_revenue", F.sum("revenue").over(w).cast(MONEY))
    return cum.crossJoin(F.broadcast(total)).select(
        "rank",
        "description",
        "revenue",
        "cum_revenue",
        F.try_divide(
            F.lit(100.0) * F.col("cum_revenue").cast("double"), F.col("_total").cast("double")
        ).alias("cum_pct"),
    )


def pareto_cutoff(pareto: DataFrame, share: float = 80.0) -> DataFrame:
    """Rows listed, rows needed to pass ``share`` percent (count at or under it
    plus one) and whether a listed row passes it."""
    row = pareto.agg(
        F.count(F.lit(1)).cast("int").alias("top_n"),
        (F.count_if(F.col("cum_pct") <= share) + 1).cast("int").alias("cutoff"),
    )
    return row.withColumn("reached", F.col("cutoff") <= F.col("top_n"))


def approx_monthly_customers(identified: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per (month, country): an estimate of distinct active customers from a
    HyperLogLog++ sketch (a fixed-size buffer per group, merged map-side), and
    the exact line count."""
    lines = identified.where(F.col("country").isNotNull())
    return lines.groupBy(month_of(F.col("invoice_ts")).alias("month"), "country").agg(
        F.approx_count_distinct("customer_id", relative_sd).cast("double").alias("active_customers"),
        F.count(F.lit(1)).cast("long").alias("lines"),
    )
