"""Association rules between products bought on one invoice.

MLlib's FP-growth finds the frequent sets of products; the rules and their measures are
joins over those sets, whose number depends on the support asked for and not on the
number of invoices.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import stored


def cross_sell_rules(lines: DataFrame, least_support: str = "0.005", least_confidence: str = "0.1") -> DataFrame:
    """Rules from a set of products to one more, with support, confidence and lift.

    A basket is the set of stock codes of one invoice; lines without an invoice number are
    left out. Both limits are decimal texts and are compared as exact fractions. The
    antecedent lists its codes in order, joined by ``|``. Without baskets there are no rules.
    """
    baskets = stored(
        lines.where(F.col("invoice_no").isNotNull()).groupBy("invoice_no").agg(F.collect_set("stock_code").alias("items")),
        "baskets",
    )
    n = baskets.count()
    support, confidence = Fraction(least_support), Fraction(least_confidence)
    fewest = max(1, -(-support.numerator * n // support.denominator))
    # Half a basket less, so that rounding cannot move the limit to the next whole number.
    growth = FPGrowth(itemsCol="items", minSupport=min(1.0, (fewest - 0.5) / max(n, 1)))
    sets = stored(growth.fit(baskets).freqItemsets.select(F.array_sort("items").alias("items"), "freq"), "frequent-sets")
    rules = sets.where(F.size("items") > 1).select(
        "items", F.col("freq").alias("baskets"), F.explode("items").alias("consequent")
    ).withColumn("given", F.array_except("items", F.array("consequent")))
    given = sets.select(F.col("items").alias("given"), F.col("freq").alias("n_given"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("n_single"))
    sure = F.col("baskets") * confidence.denominator >= F.col("n_given") * confidence.numerator
    share = F.col("baskets") / F.col("n_given")
    return rules.join(given, "given").where(sure).join(single, "consequent").select(
        F.array_join("given", "|").alias("antecedent"),
        "consequent",
        "baskets",
        (F.col("baskets") / F.lit(n)).alias("support"),
        share.alias("confidence"),
        (share / (F.col("n_single") / F.lit(n))).alias("lift"),
    )
