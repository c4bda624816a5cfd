"""Which purchase every returned unit came from."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import pickle_by_value

pickle_by_value(__name__)

_PAIR = ["customer_id", "stock_code"]
_MATCHED = "customer_id long, stock_code string, returned_at timestamp_ntz, bought_at timestamp_ntz, units long"


def match_returns(purchases: DataFrame, returns: DataFrame) -> DataFrame:
    """One row per customer, product, time of return and time of purchase, with the units.

    In order of time, each return takes units from the customer's latest purchase of the
    product that has some left, then from the one before it. ``bought_at`` is null for
    units that no earlier purchase covers. Lines without a customer are left out, and
    lines of one time count as one.
    """
    bought = purchases.select(*_PAIR, "invoice_ts", F.abs("quantity").alias("bought"), F.lit(0).alias("returned"))
    back = returns.select(*_PAIR, "invoice_ts", F.lit(0).alias("bought"), F.abs("quantity").alias("returned"))
    moves = (
        bought.unionByName(back).where("customer_id IS NOT NULL")
        .groupBy(*_PAIR, "invoice_ts").agg(F.sum("bought").alias("bought"), F.sum("returned").alias("returned"))
    )
    # Most products are never returned; only what came before a return can matter.
    last = F.max(F.when(F.col("returned") > 0, F.col("invoice_ts"))).over(Window.partitionBy(*_PAIR))
    ordered = moves.withColumn("last", last).where("invoice_ts <= last").drop("last")
    return ordered.sortWithinPartitions(*_PAIR, "invoice_ts").mapInPandas(_matched, _MATCHED)


def _matched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows come sorted, so a task holds only the unreturned purchases of one pair."""
    pair, left = None, []
    for batch in batches:
        found = []
        for customer, code, at, bought, returned in batch.itertuples(index=False, name=None):
            if pair != (customer, code):
                pair, left = (customer, code), []
            if bought:
                left.append((at, bought))
            while returned:
                since, units = left.pop() if left else (None, returned)
                taken = min(units, returned)
                found.append((customer, code, at, since, taken))
                returned -= taken
                if units > taken:
                    left.append((since, units - taken))
        rows = pd.DataFrame(found, columns=[*_PAIR, "returned_at", "bought_at", "units"])
        yield rows.astype({"returned_at": "datetime64[us]", "bought_at": "datetime64[us]"})
