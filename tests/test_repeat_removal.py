"""Exact repeats are removed with the lines of an invoice kept together."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.operators.cleaning import dedup_rows
from tillroll.schema import STORED_LINE_SCHEMA
from tillroll.plans.cleaning import cleaned


def test_lines_of_an_invoice_stay_together_and_repeats_go(spark):
    # Made-up lines: 20 invoices of 30 products and 50 lines without an invoice number.
    time = dt.datetime(2023, 1, 2, 9)

    def line(number, code, day=0):
        return (number, code, None, 1, time, Decimal("1.0000"), None, "Spain", time + dt.timedelta(days=day))

    rows = [line(str(i), f"P{p}") for i in range(20) for p in range(30)] + [line(None, "P0", day) for day in range(50)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        kept = dedup_rows(spark.createDataFrame(rows * 3, STORED_LINE_SCHEMA)).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(tuple(r)[:-1] for r in kept if r["invoice_no"]) == sorted(r for r in rows if r[0])
    assert len(kept) == len(rows)
    assert len({(r["invoice_no"], r["task"]) for r in kept if r["invoice_no"]}) == 20
    assert len({r["task"] for r in kept if r["invoice_no"] is None}) > 1


def test_tasks_follow_the_number_of_lines(spark):
    # Made-up lines, each of them twice.
    number = (F.col("id") % 1_200_000).cast("string")
    columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in STORED_LINE_SCHEMA.fields if f.name != "invoice_no"]
    lines = spark.range(2_400_000).select(number.alias("invoice_no"), *columns)
    tasks = dedup_rows(lines).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == 12 and sum(t["count"] for t in tasks) == 1_200_000
    assert max(t["count"] for t in tasks) < 110_000


def test_sales_are_read_from_the_stored_distinct_lines(spark, sf0001):
    known = cleaned(spark, sf0001)
    lines = set(known.tagged.inputFiles())
    small = set(known.fence.inputFiles()) | set(known.fill.inputFiles())
    assert lines and set(known.sales.inputFiles()) == lines | small
