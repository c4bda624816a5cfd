"""Units of every product over the next months, with a safe stock level.

Most products sell too little for a model of their own. So one regression serves all:
it learns, over every product and earlier month, how the units of the months ahead differ
from a product's recent level, by calendar month, months ahead and last year's units.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.sales import month_of
from tillroll.session import side_by_side, stored

#: Reach of the stock level above the forecast, on the log scale, while there is no
#: earlier month to learn it from.
UNKNOWN_SPREAD = 1.0
_SIZES = 12
_REWEIGHTED = 4
_LEVELS = ["now", "recent", "year", "mean_3", "mean_12"]


def monthly_units(identified: DataFrame) -> DataFrame:
    """Units per ``stock_code`` and month ``ds`` with sales."""
    return identified.groupBy("stock_code", month_of(F.col("invoice_ts")).alias("ds")).agg(F.sum("quantity").alias("units"))


def _examples(units: DataFrame, last_month: dt.date | None, ahead: int) -> DataFrame:
    """One row per product, month known so far and number of months ahead, with the units
    sold then as ``actual``, null after ``last_month``."""
    first = units.groupBy("stock_code").agg(F.min("ds").alias("first"))
    every = first.select(
        "stock_code", F.explode(F.sequence("first", F.lit(last_month).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("ds")
    )
    months = every.join(units, ["stock_code", "ds"], "left").withColumn("units", F.coalesce("units", F.lit(0)).cast("double"))
    # A product has one row a month, so its window stays small.
    own = Window.partitionBy("stock_code").orderBy("ds")
    steps = [
        F.struct(
            F.lit(h).alias("ahead"),
            F.log1p(F.lead("units", h).over(own)).alias("actual"),
            F.log1p(F.lag("units", 12 - h).over(own)).alias("last_year"),
        )
        for h in range(1, ahead + 1)
    ]
    rows = months.select(
        "stock_code", "ds",
        # Means of logs, which a single bulk order hardly moves, and logs of means.
        *[F.avg(F.log1p("units")).over(own.rowsBetween(1 - n, 0)).alias(c) for c, n in (("now", 1), ("recent", 3), ("year", 12))],
        *[F.log1p(F.avg("units").over(own.rowsBetween(1 - n, 0))).alias(f"mean_{n}") for n in (3, 12)],
        F.array(*steps).alias("steps"),
    )
    rows = rows.select("stock_code", F.col("ds").alias("known"), *_LEVELS, F.inline("steps"))
    target = F.add_months("known", F.col("ahead"))
    season = F.month(target) - 1 + 12 * (F.col("ahead") - 1)
    features = [
        *[F.col(c) for c in _LEVELS], F.coalesce("last_year", "year"), F.col("last_year").isNull().cast("double"),
        *[(season == i).cast("double") for i in range(12 * ahead)],
    ]
    return rows.withColumns({
        "ds": target, "change": F.col("actual") - F.col("year"), "features": array_to_vector(F.array(*features)),
    })


def _fit(known: DataFrame) -> LinearRegressionModel:
    """The regression with the least absolute errors, which bulk orders do not bend: least
    squares, weighted anew a few times by how far each example was off."""
    regression = LinearRegression(labelCol="change", predictionCol="found", weightCol="weight", solver="normal", regParam=1e-4)
    fitted = regression.fit(known.withColumn("weight", F.lit(1.0)))
    for _ in range(_REWEIGHTED):
        error = F.abs(F.col("change") - F.col("found"))
        fitted = regression.fit(fitted.transform(known).withColumn("weight", 1 / F.greatest(error, F.lit(0.05))).drop("found"))
    return fitted


def forecast_units(units: DataFrame, last_month: dt.date | None, ahead: int = 3, cover: float = 0.95) -> DataFrame:
    """``stock_code``, month ``ds``, ``forecast`` and ``stock_level`` for the ``ahead``
    months after ``last_month``, for every product with a line until then.

    ``units`` are those of :func:`monthly_units`; months after ``last_month`` are ignored.
    The stock level covers demand with a chance of ``cover``, judged by how far earlier
    months of products of that size, with or without a year of sales behind them, exceeded
    their forecasts. Without an earlier month to
    learn from, the forecast is the product's usual level so far.
    """
    rows = stored(_examples(units.where(F.col("ds") <= F.lit(last_month)), last_month, ahead), "demand-examples")
    known, wanted = rows.where("actual IS NOT NULL"), rows.where(F.col("known") == F.lit(last_month))
    size = F.least(F.greatest(F.floor("likely"), F.lit(0)), F.lit(_SIZES)).alias("size")
    young = F.col("last_year").isNull().alias("young")
    columns = ["stock_code", "ds", "actual", young, F.greatest(F.col("year") + F.col("change"), F.lit(0.0)).alias("likely")]
    if known.isEmpty():
        guessed = wanted.withColumn("change", F.lit(0.0)).select(*columns).withColumn("above", F.lit(UNKNOWN_SPREAD))
    else:
        fitted = _fit(known)

        def judged(examples: DataFrame) -> DataFrame:
            return fitted.transform(examples).withColumn("change", F.col("found")).select(*columns).select("*", size)

        # One row per size of forecast and for young products, two dozen at most.
        above = judged(known).groupBy("size", "young").agg(F.percentile_approx(F.col("actual") - F.col("likely"), cover, 10_000).alias("above"))
        guessed = judged(wanted).join(F.broadcast(above), ["size", "young"], "left")
    reach = F.greatest(F.coalesce("above", F.lit(UNKNOWN_SPREAD)), F.lit(0.0))
    return guessed.select(
        "stock_code", "ds", F.expm1("likely").alias("forecast"), F.expm1(F.col("likely") + reach).alias("stock_level")
    )


def demand_forecast(units: DataFrame, test_months: list[dt.date], last_month: dt.date | None) -> DataFrame:
    """Forecasts for the test months, learned from the months before them, beside the units
    sold then; and for the three months after ``last_month``, whose units are null."""
    columns = ["stock_code", "ds", "split", "units", "forecast", "stock_level"]
    fits = [lambda: forecast_units(units, last_month)]
    if test_months:
        before = (min(test_months) - dt.timedelta(days=1)).replace(day=1)
        fits.append(lambda: forecast_units(units, before, len(test_months)))
    ahead, *tested = side_by_side(fits)
    ahead = ahead.withColumns({"split": F.lit("forecast"), "units": F.lit(None).cast("long")})
    if not tested:
        return ahead.select(columns)
    tested = tested[0].join(units, ["stock_code", "ds"], "left")
    tested = tested.withColumns({"split": F.lit("test"), "units": F.coalesce("units", F.lit(0)).cast("long")})
    return tested.select(columns).unionByName(ahead.select(columns))
