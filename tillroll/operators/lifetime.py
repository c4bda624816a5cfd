"""Customer lifetime value from a model of repeat purchases.

Each customer buys in a month with a chance of their own while alive, and may leave for good
after any month; both chances vary over customers as beta distributions (Fader, Hardie and
Shang, 2010). A customer's history counts only by its months, repeat purchases and the last
of them, so the likelihood is summed over distinct histories, whose number does not grow
with the customers.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.optimise import nelder_mead
from tillroll.schema import MONEY
from tillroll.session import stored

HISTORY = ["months_observed", "repeat_months", "last_repeat"]


def purchase_histories(identified: DataFrame) -> DataFrame:
    """Per customer: months since the first purchase month, later months with a purchase, the
    last of these counted from the first, and revenue. Time ends with the last month of any sale."""
    month = F.year("invoice_ts") * 12 + F.month("invoice_ts")
    months = identified.groupBy("customer_id", month.alias("month")).agg(F.sum("line_revenue").alias("revenue"))
    months = stored(months, "customer-months")
    customers = months.groupBy("customer_id").agg(
        F.min("month").alias("first"), F.max("month").alias("last"), F.count(F.lit(1)).alias("bought"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
    )
    end = months.agg(F.max("month").alias("end"))
    return customers.crossJoin(F.broadcast(end)).select(
        "customer_id", (F.col("end") - F.col("first")).cast("int").alias("months_observed"),
        (F.col("bought") - 1).cast("int").alias("repeat_months"),
        (F.col("last") - F.col("first")).cast("int").alias("last_repeat"), "revenue",
    )


def _log_gamma(start: float, n: int) -> np.ndarray:
    return np.array([math.lgamma(start + k) for k in range(n)])


class PurchaseModel:
    """Figures of every history of up to ``months`` months under given parameters."""

    def __init__(self, alpha: float, beta: float, gamma: float, delta: float, months: int):
        size = months + 2
        x, m = np.arange(size)[:, None], np.arange(size)
        bought, missed = _log_gamma(alpha, size + 1), _log_gamma(beta, size)
        both, pair = _log_gamma(alpha + beta, size + 1), math.lgamma(alpha) + math.lgamma(beta) - math.lgamma(alpha + beta)
        left = np.where(m >= x, missed[np.maximum(m - x, 0)], -np.inf)
        # Log chance of x purchases in m given months, and of one more in the next.
        self.buys = bought[x] + left - both[m] - pair
        self.buys_again = bought[x + 1] + left - both[m + 1] - pair
        ahead = _log_gamma(delta, months + 100)
        whole = math.lgamma(gamma) + math.lgamma(delta) - math.lgamma(gamma + delta)
        # Log chance to be alive in month m, and to leave just after it.
        self.alive = math.lgamma(gamma) + ahead - _log_gamma(gamma + delta, months + 100) - whole
        self.leaves = math.lgamma(gamma + 1) + ahead - _log_gamma(gamma + delta + 1, months + 100) - whole

    def likelihood(self, n: np.ndarray, x: np.ndarray, last: np.ndarray) -> np.ndarray:
        found = np.exp(self.buys[x, n] + self.alive[n])
        for months in np.unique(n[n > last]):
            # Customers may have left after any month from their last purchase on.
            gone = np.exp(self.buys[:, :months] + self.leaves[:months])[:, ::-1].cumsum(1)[:, ::-1]
            at = np.flatnonzero((n == months) & (last < months))
            found[at] += gone[x[at], last[at]]
        return found


def fit_purchases(histories: pd.DataFrame) -> tuple[float, float, float, float]:
    """Parameters of most likelihood for distinct histories with their number ``customers``."""
    n, x, last = (histories[c].to_numpy(np.int64) for c in HISTORY)
    weight = histories["customers"].to_numpy(np.float64)

    def loss(logs: np.ndarray) -> float:
        model = PurchaseModel(*np.exp(np.clip(logs, -9, 9)), int(n.max()))
        return -float(weight @ np.log(np.maximum(model.likelihood(n, x, last), 1e-300)))

    best, _ = nelder_mead(loss, np.zeros(4), step=0.5, iters=2000)
    best, _ = nelder_mead(loss, best, step=0.1, iters=2000)
    return tuple(np.exp(np.clip(best, -9, 9)))


def lifetime_value(identified: DataFrame, ahead: int = 3) -> DataFrame:
    """Per customer: the history, the chance of being alive in the coming month, the months
    with a purchase expected in the next ``ahead`` (at most 90), spend per month bought in, and
    the product of the last two. Customers with equal histories share chances; without
    customers there are no rows."""
    customers = stored(purchase_histories(identified), "purchase-histories")
    # Histories are bounded by the cube of the months on record.
    distinct = customers.groupBy(*HISTORY).agg(F.count(F.lit(1)).alias("customers")).toPandas()
    chances = distinct[HISTORY].assign(p_alive=0.0, expected_months=0.0)
    if len(distinct):
        distinct = distinct.sort_values(HISTORY, ignore_index=True)
        n, x, last = (distinct[c].to_numpy(np.int64) for c in HISTORY)
        model = PurchaseModel(*fit_purchases(distinct), int(n.max()))
        seen = model.likelihood(n, x, last)
        coming = np.exp(model.alive[n[:, None] + np.arange(1, ahead + 1)]).sum(1)
        chances = distinct[HISTORY].assign(
            p_alive=np.exp(model.buys[x, n] + model.alive[n + 1]) / seen,
            expected_months=np.exp(model.buys_again[x, n]) * coming / seen,
        )
    schema = ", ".join(f"{c} int" for c in HISTORY) + ", p_alive double, expected_months double"
    table = identified.sparkSession.createDataFrame(list(chances.itertuples(index=False, name=None)), schema)
    spend = F.col("revenue").cast("double") / (F.col("repeat_months") + 1)
    return customers.join(F.broadcast(table), HISTORY).select(
        "customer_id", *HISTORY, "p_alive", "expected_months", spend.alias("monthly_spend"),
        (F.col("expected_months") * spend).alias("expected_value"),
    )
