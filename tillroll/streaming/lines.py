"""Structured Streaming over arriving invoice lines.

An exact repeat carries its original's arrival time. So each batch is compared with the
stored lines of the same span of arrival, however old, and only lines not stored yet are
added: no line is ever too late, and no state grows with the stream. Daily sales per
country add up the figures of each batch's new lines; lines received more than a week
after their invoice time are counted apart rather than added to revenue.

Both jobs keep their progress in a checkpoint folder, and each batch writes a folder of
its own, which a repeated batch replaces. So a restart resumes without loss or double
counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.schema import MONEY, PRICE, STORED_LINE_COLUMNS, STORED_LINE_SCHEMA

LATE_AFTER_DAYS = 7

_LEDGER_SCHEMA = T.StructType(
    [*STORED_LINE_SCHEMA.fields, T.StructField("batch", T.LongType()), T.StructField("arrival_date", T.DateType())]
)
_DAILY_SCHEMA = f"ds date, country string, revenue {MONEY.simpleString()}, lines long, late_lines long, batch long"


def read_line_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Invoice lines arriving as Parquet files in ``source_dir``, oldest first."""
    return (
        spark.readStream.schema(STORED_LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(source_dir)
    )


def _ledger(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(_LEDGER_SCHEMA).parquet(table_dir)


def add_new_lines(batch: DataFrame, batch_id: int, table_dir: str) -> DataFrame:
    """Store the lines of a batch that no other batch has stored, each once, and return them.

    Only stored lines that arrived in the batch's own span of time are read. In a stream that
    comes in order there are none, and nothing is compared.
    """
    spark = batch.sparkSession
    arrived = batch.select(*STORED_LINE_COLUMNS).distinct().withColumn("arrival_date", F.to_date("received_ts"))
    if batch_id > 0:
        received = F.col("received_ts")
        first, last, undated = batch.agg(F.min(received), F.max(received), F.count_if(received.isNull())).first()
        same_time = F.lit(False)
        if first is not None:
            first, last = (F.lit(str(t)).cast("timestamp_ntz") for t in (first, last))
            dates = F.col("arrival_date").between(F.to_date(first), F.to_date(last))
            same_time = dates & received.between(first, last)
        if undated:
            same_time |= received.isNull()
        stored = _ledger(spark, table_dir).where((F.col("batch") < batch_id) & same_time)
        if not stored.isEmpty():
            stored = stored.select([F.col(c).alias(f"_stored_{c}") for c in STORED_LINE_COLUMNS])
            same = [F.col(c).eqNullSafe(F.col(f"_stored_{c}")) for c in STORED_LINE_COLUMNS]
            arrived = arrived.join(stored, same, "left_anti")
    # Rebalancing gives each date few files, and splits a date too large for one task.
    arrived.hint("rebalance", "arrival_date").write.mode("overwrite").partitionBy("arrival_date").parquet(
        f"{table_dir}/batch={batch_id}"
    )
    return spark.read.schema(STORED_LINE_SCHEMA).parquet(f"{table_dir}/batch={batch_id}").select(*STORED_LINE_COLUMNS)


def is_sale_line(min_price: float = 0.01):
    return (
        ~F.coalesce(F.col("invoice_no").startswith("C"), F.lit(False))
        & (F.col("quantity") > 0)
        & (F.col("unit_price") >= F.lit(min_price).cast(PRICE))
    )


def daily_sales(distinct_lines: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per (invoice date, country): revenue and count of timely sale lines and
    the count of late ones. A null country is its own group."""
    sales = distinct_lines.where(is_sale_line())
    late = F.col("received_ts") > F.col("invoice_ts") + F.expr(f"INTERVAL {late_after_days} DAYS")
    value = (F.col("quantity") * F.col("unit_price")).cast(MONEY)
    return sales.groupBy(F.to_date("invoice_ts").alias("ds"), "country").agg(
        F.coalesce(F.sum(F.when(~late, value)), F.lit(0).cast(MONEY)).cast(MONEY).alias("revenue"),
        F.count_if(~late).cast("long").alias("lines"),
        F.count_if(late).cast("long").alias("late_lines"),
    )


def start_distinct_lines(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Append the distinct lines among those arrived to a Parquet table."""

    def add(batch: DataFrame, batch_id: int) -> None:
        add_new_lines(batch, batch_id, table_dir)

    return start_batches(read_line_stream(spark, source_dir, files_per_batch), add, checkpoint)


def read_distinct_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    return _ledger(spark, table_dir).select(*STORED_LINE_COLUMNS)


def start_daily_sales(
    spark: SparkSession, source_dir: str, result_dir: str, checkpoint: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Keep daily sales up to date: each batch adds the figures of its new lines. The
    lines met so far are kept beside them, below ``result_dir``."""

    def add(batch: DataFrame, batch_id: int) -> None:
        new = add_new_lines(batch, batch_id, f"{result_dir}/lines")
        daily_sales(new).write.mode("overwrite").parquet(f"{result_dir}/daily/batch={batch_id}")

    return start_batches(read_line_stream(spark, source_dir, files_per_batch), add, checkpoint)


def read_daily_sales(spark: SparkSession, result_dir: str) -> DataFrame:
    """The current daily sales: the sum of what each batch added."""
    added = spark.read.schema(_DAILY_SCHEMA).parquet(f"{result_dir}/daily")
    return added.groupBy("ds", "country").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("lines").alias("lines"),
        F.sum("late_lines").alias("late_lines"),
    )


def start_batches(stream: DataFrame, add, checkpoint: str) -> StreamingQuery:
    return (
        stream.writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
