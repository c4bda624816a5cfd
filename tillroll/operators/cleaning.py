"""Profiling and cleaning of raw invoice lines.

The cleaning order is fixed: remove exact repeats, split credit notes from
sales, drop non-positive quantities, drop prices under a minimum, cap prices at
one global upper fence, fill missing descriptions from the stock code's most
frequent one, flag guest purchases and add line revenue. Returns get only the
repeat removal and the split. The price fence and description fill are computed
with guests present; identified sales (known customers) feed every later
analysis.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.schema import MONEY, PRICE, STORED_LINE_COLUMNS
from tillroll.functions.quantiles import bounded_quantiles
from tillroll.session import fit_partitions, side_by_side, stored


def pct_rounded(num: Column, den: Column, places: int = 2) -> Column:
    """100 * num / den for non-negative integers, rounded half away from zero in
    exact integer arithmetic; null when den is 0."""
    scale = 10**places
    n = num.cast("long")
    d = den.cast("long")
    rounded = F.floor((n * F.lit(200 * scale) + d) / (d * F.lit(2))).cast("double") / F.lit(float(scale))
    return F.when(d > 0, rounded)


# ---------------------------------------------------------------- profiling


def quality_report(lines: DataFrame) -> DataFrame:
    """One row per column: type, null count and percent, distinct non-null
    values, and the smallest and largest non-null value as text.

    Lines are read once, into a long table of (column, value) pairs with one value field
    per type. Its groups are the distinct values with their number of rows, from which all
    figures follow; a value that many lines share is counted before the shuffle.
    """
    types = [lines.schema[c].dataType for c in lines.columns]
    values = {t.simpleString(): (f"_v{i}", t) for i, t in enumerate(types)}
    pairs, columns = [], []
    for i, (c, own) in enumerate(zip(lines.columns, types)):
        fields = [(F.col(c) if t == own else F.lit(None).cast(t)).alias(v) for v, t in values.values()]
        pairs.append(F.struct(F.lit(i).alias("_i"), *fields))
        columns.append(F.struct(F.lit(i).alias("_i"), F.lit(c).alias("column"), F.lit(own.simpleString()).alias("dtype")))
    names = [v for v, _ in values.values()]
    distinct = lines.select(F.inline(F.array(*pairs))).groupBy("_i", *names).agg(F.count(F.lit(1)).alias("_n"))
    known = reduce(or_, [F.col(v).isNotNull() for v in names])
    profile = distinct.groupBy("_i").agg(
        F.sum("_n").alias("_rows"),
        F.sum(F.when(~known, F.col("_n"))).alias("_nulls"),
        F.count_if(known).alias("_unique"),
        F.coalesce(*[F.min(v).cast("string") for v in names]).alias("sample_min"),
        F.coalesce(*[F.max(v).cast("string") for v in names]).alias("sample_max"),
    )
    nulls = F.coalesce(F.col("_nulls"), F.lit(0)).cast("long")
    # Both sides have one row per column.
    described = lines.sparkSession.range(1).select(F.inline(F.array(*columns)))
    return described.join(F.broadcast(profile), "_i", "left").select(
        "column",
        "dtype",
        nulls.alias("null_count"),
        pct_rounded(nulls, F.col("_rows")).alias("null_pct"),
        F.coalesce(F.col("_unique"), F.lit(0)).cast("long").alias("unique_values"),
        "sample_min",
        "sample_max",
    )


def dataset_summary(lines: DataFrame) -> DataFrame:
    """Rows, columns, time span, distinct customers and invoices of the raw lines."""
    return lines.agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.lit(len(lines.columns)).cast("int").alias("column_count"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
        F.count_distinct("customer_id").cast("long").alias("customers"),
        F.count_distinct("invoice_no").cast("long").alias("invoices"),
    )


# ---------------------------------------------------------------- cleaning steps


def dedup_rows(lines: DataFrame) -> DataFrame:
    """Exact repeats removed; nulls compare equal.

    Lines are dealt by invoice and arrival date before they are compared, so a task
    holds its own share of them, not all lines of a large input file. Lines of one invoice stay
    together, which lets later counts per invoice or customer collapse before their
    shuffle; the date spreads lines without an invoice number. The number of tasks follows
    that of the lines, so that the memory of each stays the same and none spills."""
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, fit_partitions(lines))
    place = F.xxhash64(F.col("invoice_no"), F.to_date("received_ts"))
    return lines.withColumn("_place", place).repartition(tasks, "_place").dropDuplicates().drop("_place")


def is_credit_note(invoice_no: Column) -> Column:
    """Upper-case ``C`` prefix; a null invoice number is a sale."""
    return F.coalesce(invoice_no.startswith("C"), F.lit(False))


def split_returns(distinct_lines: DataFrame) -> DataFrame:
    """Tag each distinct line ``is_return`` by its invoice prefix alone."""
    return distinct_lines.withColumn("is_return", is_credit_note(F.col("invoice_no")).cast("int"))


def returns_of(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("is_return") == 1).drop("is_return")


def sales_of(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("is_return") == 0).drop("is_return")


def filter_quantity(sale_lines: DataFrame) -> DataFrame:
    return sale_lines.where(F.col("quantity") > 0)


def filter_price(lines: DataFrame, min_price: float = 0.01) -> DataFrame:
    return lines.where(F.col("unit_price") >= F.lit(min_price).cast(PRICE))


def price_fence(priced: DataFrame, multiplier: float = 5.0) -> DataFrame:
    """One row: q1, q3 and ``price_cap`` = q3 + multiplier * (q3 - q1).

    Spark's exact ``percentile`` keeps one count per distinct price, which is
    bounded by the price range in cents. With two-decimal prices the cap is
    exact in four places, so it is rounded there and held as a decimal.
    """
    q = bounded_quantiles(priced, "unit_price", {"q1": 0.25, "q3": 0.75})
    cap = F.col("q3") + F.lit(float(multiplier)) * (F.col("q3") - F.col("q1"))
    return q.select("q1", "q3", F.round(cap, 4).cast(PRICE).alias("price_cap"))


def winsorize_price(priced: DataFrame, multiplier: float = 5.0, fence: DataFrame | None = None) -> DataFrame:
    """Cap ``unit_price`` at the global fence; adds the ``price_cap`` column.

    ``fence`` is the result of :func:`price_fence` where it exists already."""
    fence = price_fence(priced, multiplier) if fence is None else fence
    # The fence is a single row: a proven bound for broadcasting.
    capped = priced.crossJoin(F.broadcast(fence.select("price_cap")))
    return capped.withColumn(
        "unit_price",
        F.when(F.col("unit_price") > F.col("price_cap"), F.col("price_cap")).otherwise(F.col("unit_price")),
    )


def description_fill(lines: DataFrame) -> DataFrame:
    """Per stock code, its most frequent non-null description; ties go to the
    smallest by code point. Counting (code, description) pairs is a partial
    aggregate, so a hot product costs no more than a cold one."""
    pairs = (
        lines.where(F.col("description").isNotNull())
        .groupBy("stock_code", "description")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return pairs.groupBy("stock_code").agg(
        F.min_by("description", F.struct((-F.col("_n")).alias("k"), F.col("description").alias("d"))).alias(
            "fill_description"
        )
    )


def impute_description(
    lines: DataFrame, fill_from: DataFrame | None = None, fill: DataFrame | None = None
) -> DataFrame:
    """Fill null descriptions from :func:`description_fill`; other values stay.

    ``fill_from`` names the rows the most frequent descriptions are counted on
    (by default ``lines``); capping prices changes no row or description, so
    the cleaning chain counts on the priced rows directly. ``fill`` is the lookup
    itself where it exists already. Only lines without a
    description meet the lookup, which has one row per stock code; the others
    are not shuffled.
    """
    columns = [c for c in lines.columns if c != "price_cap"]
    missing = lines.where(F.col("description").isNull()).select(columns)
    if fill is None:
        fill = description_fill(lines if fill_from is None else fill_from)
    filled = missing.drop("description").join(fill, "stock_code", "left")
    return lines.where(F.col("description").isNotNull()).select(columns).unionByName(
        filled.withColumnRenamed("fill_description", "description").select(columns)
    )


def flag_guests(lines: DataFrame) -> DataFrame:
    return lines.withColumn("is_guest", F.col("customer_id").isNull().cast("int"))


def line_revenue(lines: DataFrame) -> DataFrame:
    return lines.withColumn("line_revenue", (F.col("quantity") * F.col("unit_price")).cast(MONEY))


def identified_sales(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("customer_id").isNotNull())


# ---------------------------------------------------------------- whole job


@dataclass
class CleanedTables:
    """Outputs of :func:`clean`. ``sales`` keeps guests; ``identified`` does not."""

    distinct: DataFrame
    tagged: DataFrame
    returns: DataFrame
    priced: DataFrame
    fence: DataFrame
    fill: DataFrame
    sales: DataFrame
    identified: DataFrame


def clean(
    lines: DataFrame, min_price: float = 0.01, price_multiplier: float = 5.0, store_distinct: bool = True
) -> CleanedTables:
    """Cleaning chain from raw lines to sales and identified sales.

    The distinct, tagged lines feed the returns, the price fence, the
    description counts and the sales, so by default they are stored once as
    Parquet (one repeat-removal shuffle), with the small tables of the fence and
    the descriptions beside them. Sales then follow from a stored line on its own:
    they stay lazy, and every reader takes only the columns it needs.
    """
    lines = lines.select(*STORED_LINE_COLUMNS)
    distinct = dedup_rows(lines)
    tagged = split_returns(distinct)
    if store_distinct:
        tagged = stored(tagged, "distinct-lines")
        distinct = tagged.drop("is_return")
    priced = filter_price(filter_quantity(sales_of(tagged)), min_price)
    fence, fill = price_fence(priced, price_multiplier), description_fill(priced)
    if store_distinct:
        fence, fill = side_by_side([lambda: stored(fence, "price-fence"), lambda: stored(fill, "descriptions")])
    capped = winsorize_price(priced, fence=fence)
    filled = impute_description(capped, fill=fill)
    sales = line_revenue(flag_guests(filled))
    return CleanedTables(
        distinct=distinct,
        tagged=tagged,
        returns=returns_of(tagged),
        priced=priced,
        fence=fence,
        fill=fill,
        sales=sales,
        identified=identified_sales(sales),
    )


def cleaning_audit(
    lines: DataFrame,
    min_price: float = 0.01,
    price_multiplier: float = 5.0,
    tables: CleanedTables | None = None,
) -> DataFrame:
    """One row counting what each cleaning step removed, capped, filled or flagged.

    ``tables`` are the cleaned ``lines`` where they exist already.

    Counts come from single aggregates over the raw lines, the stored distinct
    lines, the priced lines and the sales, each a one-row table.
    """
    lines = lines.select(*STORED_LINE_COLUMNS)
    t = tables or clean(lines, min_price, price_multiplier)
    raw = lines.agg(F.count(F.lit(1)).cast("long").alias("raw_rows"))
    positive = F.col("quantity") > 0
    price_ok = F.col("unit_price") >= F.lit(min_price).cast(PRICE)
    split_counts = t.tagged.agg(
        F.count(F.lit(1)).cast("long").alias("_distinct"),
        F.count_if(F.col("is_return") == 1).cast("long").alias("return_rows"),
        F.count_if(F.col("is_return") == 0).cast("long").alias("sale_rows"),
        F.count_if((F.col("is_return") == 0) & ~F.coalesce(positive, F.lit(False))).cast("long").alias(
            "quantity_removed"
        ),
        F.count_if(
            (F.col("is_return") == 0) & positive & ~F.coalesce(price_ok, F.lit(False))
        ).cast("long").alias("price_removed"),
    )
    fence = t.fence.select("price_cap")
    priced_counts = t.priced.crossJoin(F.broadcast(fence)).agg(
        F.count_if(F.col("unit_price") > F.col("price_cap")).cast("long").alias("rows_capped"),
        F.count_if(F.col("description").isNull()).cast("long").alias("_null_before"),
    )
    sale_counts = t.sales.agg(
        F.count(F.lit(1)).cast("long").alias("_sales"),
        F.count_if(F.col("description").isNull()).cast("long").alias("descriptions_null"),
        F.count_if(F.col("customer_id").isNull()).cast("long").alias("guest_rows"),
        F.count_if(F.col("customer_id").isNotNull()).cast("long").alias("identified_rows"),
    )
    # Every part is a single row.
    row = raw.crossJoin(split_counts).crossJoin(fence).crossJoin(priced_counts).crossJoin(sale_counts)
    return row.select(
        "raw_rows",
        (F.col("raw_rows") - F.col("_distinct")).alias("duplicates_removed"),
        "return_rows",
        "sale_rows",
        "quantity_removed",
        "price_removed",
        "price_cap",
        "rows_capped",
        (F.col("_null_before") - F.col("descriptions_null")).alias("descriptions_filled"),
        "descriptions_null",
        "guest_rows",
        pct_rounded(F.col("guest_rows"), F.col("_sales")).alias("guest_pct"),
        "identified_rows",
    )
