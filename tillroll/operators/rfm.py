"""Customer recency, frequency and monetary (RFM) features and scores.

Recency counts whole elapsed 24-hour periods from a customer's last purchase to
a snapshot (by default the latest purchase plus one day). Recency is scored on
quantile bins of its values; frequency and spend are scored on quantile bins of
their ranks, with ties split by customer id, which reproduces ``pandas.qcut`` on
ranks and is not ``ntile``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.schema import MONEY
from tillroll.functions.quantiles import bounded_quantiles
from tillroll.functions.selection import after, rows_at
from tillroll.functions.stats import whole_days
from tillroll.session import side_by_side, stored


def default_snapshot(identified: DataFrame) -> DataFrame:
    """One row: ``snapshot`` = latest invoice time plus 24 hours."""
    return identified.agg((F.max("invoice_ts") + F.expr("INTERVAL 1 DAY")).alias("snapshot"))


def snapshot_frame(identified: DataFrame, snapshot: dt.datetime | None = None) -> DataFrame:
    if snapshot is None:
        return default_snapshot(identified)
    spark = identified.sparkSession
    return spark.range(1).select(F.lit(str(snapshot)).cast("timestamp_ntz").alias("snapshot"))


def customer_activity(identified: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per customer: first and last purchase, invoices, spend, and the snapshot.

    One grouped aggregate on customer_id (partial, then final). The snapshot is
    a single row, so broadcasting it is bounded.
    """
    per_customer = identified.groupBy("customer_id").agg(
        F.min("invoice_ts").alias("first_purchase"),
        F.max("invoice_ts").alias("last_purchase"),
        F.count_distinct("invoice_no").cast("long").alias("frequency"),
        F.sum("line_revenue").cast(MONEY).alias("monetary"),
    )
    return per_customer.crossJoin(F.broadcast(snapshot))


def rfm_table(identified: DataFrame, snapshot: dt.datetime | None = None) -> DataFrame:
    """customer_id, recency, frequency, monetary."""
    act = customer_activity(identified, snapshot_frame(identified, snapshot))
    return act.select(
        "customer_id",
        whole_days(F.col("last_purchase"), F.col("snapshot")).alias("recency"),
        "frequency",
        "monetary",
    )


def customer_tenure(identified: DataFrame, snapshot: dt.datetime | None = None) -> DataFrame:
    """RFM plus first purchase and tenure in whole days, sharing one snapshot."""
    act = customer_activity(identified, snapshot_frame(identified, snapshot))
    return act.select(
        "customer_id",
        whole_days(F.col("last_purchase"), F.col("snapshot")).alias("recency"),
        "frequency",
        "monetary",
        "first_purchase",
        whole_days(F.col("first_purchase"), F.col("snapshot")).alias("tenure_days"),
    )


def rfm_checks(identified: DataFrame, snapshot: dt.datetime | None = None, strict: bool = False) -> DataFrame:
    """One row of range checks on the customer table.

    ``late_customers`` compares times, since truncating to days hides a purchase
    less than a day after the snapshot. In strict mode a failed check raises.
    """
    act = customer_activity(identified, snapshot_frame(identified, snapshot)).withColumn(
        "recency", whole_days(F.col("last_purchase"), F.col("snapshot"))
    )
    out = act.agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.min("recency").alias("min_recency"),
        F.max("recency").alias("max_recency"),
        F.min("frequency").alias("min_frequency"),
        F.max("frequency").alias("max_frequency"),
        F.min("monetary").alias("min_monetary"),
        F.max("monetary").alias("max_monetary"),
        F.count_if(F.col("last_purchase") > F.col("snapshot")).cast("long").alias("late_customers"),
        F.count_if(F.col("frequency") < 1).cast("long").alias("low_frequency"),
        F.count_if(F.col("monetary") <= 0).cast("long").alias("low_monetary"),
    ).withColumn(
        "passed",
        (F.col("late_customers") == 0) & (F.col("low_frequency") == 0) & (F.col("low_monetary") == 0),
    )
    if strict:
        row = out.first()
        if not row["passed"]:
            raise ValueError(
                "customer table failed its checks: "
                f"{row['late_customers']} late, {row['low_frequency']} without invoices, "
                f"{row['low_monetary']} without positive spend"
            )
    return out


def recency_score(rfm: DataFrame, q: int = 5) -> DataFrame:
    """r_score = q - (number of inner quantile edges strictly below recency).

    Edges are exact linear quantiles of recency values; whole days have a
    bounded domain, so Spark's exact ``percentile`` suffices.
    """
    probs = {f"e{i}": i / q for i in range(1, q)}
    edges = bounded_quantiles(rfm, "recency", probs)
    below = sum((F.col(f"e{i}") < F.col("recency").cast("double")).cast("int") for i in range(1, q))
    return rfm.crossJoin(F.broadcast(edges)).select(
        "customer_id", "recency", (F.lit(q) - below).cast("int").alias("r_score")
    )


def frequency_monetary_scores(rfm: DataFrame, q: int = 5) -> DataFrame:
    """f_score and m_score from ranks r of n ordered by (value, customer_id):
    max(1, ceil(q * (r - 1) / (n - 1))) in integer arithmetic.

    A score rises by one after each of q - 1 customers in that order; only these
    are looked for, and every customer is compared with them."""
    base = stored(rfm.select("customer_id", "frequency", "monetary"), "customer-values")

    def score(value: str):
        order = [value, "customer_id"]
        cuts = rows_at(base, order, lambda n: [s * (n - 1) // q for s in range(1, q)]).get((), (0, {}))
        n, at = cuts
        passed = [after(order, at[s * (n - 1) // q]).cast("int") for s in range(1, q) if at]
        return sum(passed, F.lit(1)).cast("int")

    f_score, m_score = side_by_side([lambda: score("frequency"), lambda: score("monetary")])
    return base.withColumns({"f_score": f_score, "m_score": m_score})


def rfm_scores(rfm: DataFrame, q: int = 5) -> DataFrame:
    """r, f and m scores, their sum and their three-digit code.

    The customer table feeds three orderings, so it is stored once and each
    reads the stored copy instead of recomputing the cleaning chain."""
    rfm = stored(rfm.select("customer_id", "recency", "frequency", "monetary"), "customers")
    r = recency_score(rfm, q).select("customer_id", "r_score")
    fm = frequency_monetary_scores(rfm, q).select("customer_id", "f_score", "m_score")
    return r.join(fm, "customer_id").select(
        "customer_id",
        "r_score",
        "f_score",
        "m_score",
        (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int").alias("rfm_score"),
        F.concat(
            F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")
        ).alias("rfm_segment"),
    )


def log_features(rfm: DataFrame) -> DataFrame:
    return rfm.select(
        "customer_id",
        F.log1p(F.col("recency").cast("double")).alias("log_recency"),
        F.log1p(F.col("frequency").cast("double")).alias("log_frequency"),
        F.log1p(F.col("monetary").cast("double")).alias("log_monetary"),
    )


def customer_features(identified: DataFrame, snapshot: dt.datetime | None = None, q: int = 5) -> DataFrame:
    """One row per customer: tenure, scores, code and logs from one snapshot."""
    tenure = stored(customer_tenure(identified, snapshot), "customer-tenure")
    scores = rfm_scores(tenure.select("customer_id", "recency", "frequency", "monetary"), q)
    logs = log_features(tenure)
    return tenure.join(scores, "customer_id").join(logs, "customer_id").select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        "first_purchase",
        "tenure_days",
        "r_score",
        "f_score",
        "m_score",
        "rfm_score",
        "rfm_segment",
        "log_recency",
        "log_frequency",
        "log_monetary",
    )
