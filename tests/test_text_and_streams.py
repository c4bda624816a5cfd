"""Text ingest rules, CSV round trips, the reusable stored copy and the
streaming jobs' restart behaviour."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.schema import LANDED_SCHEMA, STORED_LINE_SCHEMA
from tillroll.streaming import lines as streams


def _landed(spark, rows):
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def _stage(spark, df, landing, months):
    for m in months:
        part = df.where(F.trunc(F.to_date("received_ts"), "month") == F.lit(m))
        part.coalesce(1).write.parquet(f"{landing}/arrival={m}")


def test_streams_resume_without_loss_or_double_counting(spark, sf0001):
    from tillroll.sources import tables

    spark.conf.set("spark.sql.session.timeZone", "UTC")
    root = tempfile.mkdtemp(prefix="tillroll-stream-")
    lines = tables.invoice_lines(spark, sf0001)
    months = sorted(
        r[0].isoformat() for r in lines.select(F.trunc(F.to_date("received_ts"), "month")).distinct().collect()
    )
    half = len(months) // 2
    _stage(spark, lines, f"{root}/landing", months[:half])
    streams.start_distinct_lines(spark, f"{root}/landing", f"{root}/table", f"{root}/ck1").awaitTermination()
    streams.start_daily_sales(spark, f"{root}/landing", f"{root}/daily", f"{root}/ck2").awaitTermination()
    # The stream stops; more lines arrive; the jobs restart from their checkpoints.
    _stage(spark, lines, f"{root}/landing", months[half:])
    streams.start_distinct_lines(spark, f"{root}/landing", f"{root}/table", f"{root}/ck1").awaitTermination()
    streams.start_daily_sales(spark, f"{root}/landing", f"{root}/daily", f"{root}/ck2").awaitTermination()

    distinct = streams.read_distinct_lines(spark, f"{root}/table")
    assert distinct.count() == lines.distinct().count()
    assert distinct.exceptAll(lines.distinct()).count() == 0

    batch = lines.distinct().where(streams.is_sale_line())
    late = F.col("received_ts") > F.col("invoice_ts") + F.expr("INTERVAL 7 DAYS")
    want = batch.groupBy(F.to_date("invoice_ts").alias("ds"), "country").agg(
        F.coalesce(F.sum(F.when(~late, F.col("quantity") * F.col("unit_price"))), F.lit(0)).cast("decimal(38,4)").alias("revenue"),
        F.count_if(~late).alias("lines"),
        F.count_if(late).alias("late_lines"),
    )
    got = streams.read_daily_sales(spark, f"{root}/daily")
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_stream_keeps_lines_far_behind_and_drops_their_repeats(spark):
    # Made-up lines: the second file holds one nine days behind, one without an arrival
    # time, and a repeat of each line of the first file.
    def line(number, day):
        received = dt.datetime(2023, 3, day, 9, 0) if day else None
        return (number, "A", None, 2, dt.datetime(2023, 3, 1, 8, 0), Decimal("1.5000"), None, "France", received)

    root = tempfile.mkdtemp(prefix="tillroll-late-")
    first = [line("1", 20), line("2", 2), line("3", None)]
    for name, rows in (("a", first), ("b", [*first, line("4", 11), line("5", None)])):
        spark.createDataFrame(rows, STORED_LINE_SCHEMA).coalesce(1).write.parquet(f"{root}/landing/arrival={name}")
        streams.start_distinct_lines(spark, f"{root}/landing", f"{root}/table", f"{root}/ck1").awaitTermination()
        streams.start_daily_sales(spark, f"{root}/landing", f"{root}/daily", f"{root}/ck2").awaitTermination()
    stored = streams.read_distinct_lines(spark, f"{root}/table")
    assert sorted(r["invoice_no"] for r in stored.collect()) == ["1", "2", "3", "4", "5"]
    # A batch that runs again replaces what it wrote.
    again = spark.createDataFrame([*first, line("4", 11), line("5", None)], STORED_LINE_SCHEMA)
    assert streams.add_new_lines(again, 1, f"{root}/table").count() == 2
    assert streams.read_distinct_lines(spark, f"{root}/table").count() == 5
    [day] = streams.read_daily_sales(spark, f"{root}/daily").collect()
    # Without an arrival time a line is neither timely nor late.
    assert (day["lines"], day["late_lines"]) == (1, 2)


def test_only_stored_lines_of_the_same_arrival_time_are_compared(spark, tmp_path, monkeypatch):
    # Made-up lines that arrive on one day; one without arrival time.
    day = dt.datetime(2023, 1, 2)

    def batch(*hours):
        times = [None if h is None else day + dt.timedelta(hours=h, microseconds=7) for h in hours]
        rows = [("1", "P", None, 1, day, Decimal("1.0000"), None, "Spain", t) for t in times]
        return spark.createDataFrame(rows, STORED_LINE_SCHEMA)

    compared = []
    frame = type(batch(1))
    join = frame.join
    monkeypatch.setattr(frame, "join", lambda *args: compared.append(1) or join(*args))
    table = str(tmp_path / "lines")
    sizes = [streams.add_new_lines(batch(*h), i, table).count() for i, h in enumerate([(1, 2, None), (3, 4, 4), (2, 5, None)])]
    assert sizes == [3, 2, 1]
    assert len(compared) == 1
