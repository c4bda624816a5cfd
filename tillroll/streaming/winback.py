"""Win-back emails for customers who have stopped buying, from arriving invoice lines.

An email falls due a number of idle days after a purchase, and is sent if the purchase had
arrived by then and no later one had. Each batch stores its purchases and decides the
emails that fell due since the batch before, from the purchases of that period alone: it
reads no older ones, and no state grows with the stream. Every batch writes folders of its
own, which a repeated batch replaces, so a restart neither loses nor repeats an email.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.streaming.lines import is_sale_line, read_line_stream, start_batches

IDLE_DAYS = (45, 75)

_PURCHASES = "customer_id long, invoice_ts timestamp_ntz, received_ts timestamp_ntz, batch long, month date"
_CLOCK = "clock timestamp_ntz, batch long"
_EMAILS = "customer_id long, last_purchase timestamp_ntz, idle_days int, due_at timestamp_ntz, settled boolean, batch long"


def due_emails(purchases: DataFrame, idle_days: Sequence[int] = IDLE_DAYS) -> DataFrame:
    """The emails that ``purchases`` (customer, invoice time, arrival time) call for, with
    the time each is due. Several lines of one time count as one purchase, known from the
    first arrival on."""
    known = purchases.groupBy("customer_id", F.col("invoice_ts").alias("last_purchase")).agg(F.min("received_ts").alias("known_at"))
    later = Window.partitionBy("customer_id").orderBy(F.desc("last_purchase")).rowsBetween(Window.unboundedPreceding, -1)
    emails = known.withColumn("bought_again", F.min("known_at").over(later)).select(
        "*",
        F.inline(F.array(*[
            F.struct(F.lit(d).alias("idle_days"), (F.col("last_purchase") + F.expr(f"INTERVAL {d * 24} HOURS")).alias("due_at"))
            for d in idle_days
        ])),
    )
    wanted = (F.col("known_at") <= F.col("due_at")) & F.coalesce(F.col("bought_again") > F.col("due_at"), F.lit(True))
    return emails.where(wanted).select("customer_id", "last_purchase", "idle_days", "due_at")


def start_winback_emails(
    spark: SparkSession, source_dir: str, result_dir: str, checkpoint: str,
    idle_days: Sequence[int] = IDLE_DAYS, files_per_batch: int = 1,
) -> StreamingQuery:
    """Decide the emails that fall due as lines arrive, in order of ``received_ts``."""

    def add(batch: DataFrame, batch_id: int) -> None:
        own = batch.where(is_sale_line() & F.col("customer_id").isNotNull()).groupBy("customer_id", "invoice_ts")
        bought = own.agg(F.min("received_ts").alias("received_ts")).withColumn("month", F.trunc("invoice_ts", "month"))
        bought.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(f"{result_dir}/purchases/batch={batch_id}")
        clock = batch.agg(F.max("received_ts").alias("clock"))
        clock.write.mode("overwrite").parquet(f"{result_dir}/clock/batch={batch_id}")

        times = spark.read.schema(_CLOCK).parquet(f"{result_dir}/clock")
        now, before = times.agg(
            F.max(F.when(F.col("batch") <= batch_id, F.col("clock"))), F.max(F.when(F.col("batch") < batch_id, F.col("clock")))
        ).first()
        purchases = spark.read.schema(_PURCHASES).parquet(f"{result_dir}/purchases").where(F.col("batch") <= batch_id)
        due = F.col("due_at") <= F.lit(now)
        if before is not None:
            oldest = F.lit(before) - F.expr(f"INTERVAL {max(idle_days) * 24} HOURS")
            purchases = purchases.where((F.col("invoice_ts") >= oldest) & (F.col("month") >= F.trunc(oldest, "month")))
            due &= F.col("due_at") >= F.lit(before)
        # Lines that arrive at this very moment may still come with the next batch, which
        # then decides the emails due now once more.
        emails = due_emails(purchases, idle_days).where(due).withColumn("settled", F.col("due_at") < F.lit(now))
        emails.write.mode("overwrite").parquet(f"{result_dir}/emails/batch={batch_id}")

    return start_batches(read_line_stream(spark, source_dir, files_per_batch), add, checkpoint)


def read_winback_emails(spark: SparkSession, result_dir: str) -> DataFrame:
    """All emails due by the latest arrival."""
    emails = spark.read.schema(_EMAILS).parquet(f"{result_dir}/emails")
    latest = spark.read.schema(_CLOCK).parquet(f"{result_dir}/clock").agg(F.max("batch").alias("latest"))
    chosen = emails.crossJoin(F.broadcast(latest)).where("settled OR batch = latest")
    return chosen.select("customer_id", "last_purchase", "idle_days", "due_at")
