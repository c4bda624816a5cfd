"""Cleaning queries over the stored invoice lines.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame. The ``*_SQL`` constants state the same results in SQL over the
raw tables; the test-suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll import session
from tillroll.operators import cleaning as ops
from tillroll.plans.sql import with_cleaning
from tillroll.sources import tables


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return tables.invoice_lines(spark, data_dir)


#: The cleaned tables of this process, by application and state of the source table.
_cleaned: dict[tuple, tuple[ops.CleanedTables, list[str]]] = {}


def cleaned(spark: SparkSession, data_dir: str) -> ops.CleanedTables:
    """The cleaned tables of ``data_dir``. The first query that needs them stores the distinct
    lines as Parquet, which every later one of the same Spark application reads.

    They are built anew when the source table's time, size or number of files changes, or
    when the stored copies are gone.
    """
    lines = _lines(spark, data_dir)
    source = session.file_state(spark, tables.table_path(data_dir, "invoice_lines"))
    key = (spark.sparkContext.applicationId, data_dir, source)
    known, files = _cleaned.get(key, (None, []))
    if known is None or not all(session.file_state(spark, f) for f in files):
        known = ops.clean(lines)
        _cleaned[key] = known, [f for t in (known.tagged, known.fence, known.fill) for f in t.inputFiles()[:1]]
    return known


# ---------------------------------------------------------------- profiling

QUALITY_REPORT_SQL = """
SELECT column_name AS "column", dtype, null_count, null_pct, unique_values, sample_min, sample_max
FROM (
  SELECT 'invoice_no' AS column_name, 'string' AS dtype, count(*) - count(invoice_no) AS null_count,
         floor(((count(*) - count(invoice_no)) * 20000 + count(*)) / (2 * count(*))) / 100.0 AS null_pct,
         count(DISTINCT invoice_no) AS unique_values, min(invoice_no) AS sample_min, max(invoice_no) AS sample_max
  FROM invoice_lines
  UNION ALL
  SELECT 'stock_code', 'string', count(*) - count(stock_code),
         floor(((count(*) - count(stock_code)) * 20000 + count(*)) / (2 * count(*))) / 100.0,
         count(DISTINCT stock_code), min(stock_code), max(stock_code)
  FROM invoice_lines
  UNION ALL
  SELECT 'description', 'string', count(*) - count(description),
         floor(((count(*) - count(description)) * 20000 + count(*)) / (2 * count(*))) / 100.0,
         count(DISTINCT description), min(description), max(description)
  FROM invoice_lines
  UNION ALL
  SELECT 'quantity', 'bigint', count(*) - count(quantity),
         floor(((count(*) - count(quantity)) * 20000 + count(*)) / (2 * count(*))) / 100.0,
         count(DISTINCT quantity), CAST(min(quantity) AS VARCHAR), CAST(max(quantity) AS VARCHAR)
  FROM invoice_lines
  UNION ALL
  SELECT 'invoice_ts', 'timestamp_ntz', count(*) - count(invoice_ts),
         floor(((count(*) - count(invoice_ts)) * 20000 + count(*)) / (2 * count(*))) / 100.0,
         count(DISTINCT invoice_ts), CAST(min(invoice_ts) AS VARCHAR), CAST(max(invoice_ts) AS VARCHAR)
  FROM invoice_lines
  UNION ALL
  SELECT 'unit_price', 'decimal(18,4)', count(*) - count(unit_price),
         floor(((count(*) - count(unit_price)) * 20000 + count(*)) / (2 * count(*))) / 100.0,
         count(DISTINCT unit_price), CAST(min(unit_price) AS VARCHAR), CAST(max(unit_price) AS VARCHAR)
  FROM invoice_lines
  UNION ALL
  SELECT 'customer_id', 'bigint', count(*) - count(customer_id),
         floor(((count(*) - count(customer_id)) * 20000 + count(*)) / (2 * count(*))) / 100.0,
         count(DISTINCT customer_id), CAST(min(customer_id) AS VARCHAR), CAST(max(customer_id) AS VARCHAR)
  FROM invoice_lines
  UNION ALL
  SELECT 'country', 'string', count(*) - count(country),
         floor(((count(*) - count(country)) * 20000 + count(*)) / (2 * count(*))) / 100.0,
         count(DISTINCT country), min(country), max(country)
  FROM invoice_lines
  UNION ALL
  SELECT 'received_ts', 'timestamp_ntz', count(*) - count(received_ts),
         floor(((count(*) - count(received_ts)) * 20000 + count(*)) / (2 * count(*))) / 100.0,
         count(DISTINCT received_ts), CAST(min(received_ts) AS VARCHAR), CAST(max(received_ts) AS VARCHAR)
  FROM invoice_lines
)
"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every raw column before cleaning."""
    return ops.quality_report(_lines(spark, data_dir))


DATASET_SUMMARY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(9 AS INTEGER) AS column_count,
       min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS invoices
FROM invoice_lines
"""


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and span of the raw lines, repeats counted."""
    return ops.dataset_summary(_lines(spark, data_dir))


# ---------------------------------------------------------------- cleaning steps

DEDUP_ROWS_SQL = with_cleaning("SELECT * FROM distinct_lines")


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with exact repeats removed."""
    return ops.dedup_rows(_lines(spark, data_dir))


SPLIT_RETURNS_SQL = with_cleaning("SELECT * FROM tagged")


def split_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines tagged as return or sale by invoice prefix."""
    return ops.split_returns(ops.dedup_rows(_lines(spark, data_dir)))


FILTER_QUANTITY_SQL = with_cleaning("SELECT * FROM positive")


def filter_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines with a positive quantity."""
    return ops.filter_quantity(ops.sales_of(ops.split_returns(ops.dedup_rows(_lines(spark, data_dir)))))


FILTER_PRICE_SQL = with_cleaning("SELECT * FROM priced")


def filter_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-quantity sale lines priced at least one cent."""
    return cleaned(spark, data_dir).priced


WINSORIZE_PRICE_SQL = with_cleaning("SELECT * FROM capped")


def winsorize_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced lines with unit price capped at the global upper fence."""
    known = cleaned(spark, data_dir)
    return ops.winsorize_price(known.priced, fence=known.fence)


IMPUTE_DESCRIPTION_SQL = with_cleaning("SELECT * EXCLUDE (was_null) FROM filled")


def impute_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped lines with missing descriptions filled from the stock code's mode."""
    known = cleaned(spark, data_dir)
    return ops.impute_description(ops.winsorize_price(known.priced, fence=known.fence), fill=known.fill)


FLAG_GUESTS_SQL = with_cleaning("SELECT * EXCLUDE (line_revenue) FROM sales")


def flag_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled lines with the guest flag."""
    return cleaned(spark, data_dir).sales.drop("line_revenue")


LINE_REVENUE_SQL = with_cleaning("SELECT * FROM sales")


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales: clean lines with guests, flag and line revenue."""
    return cleaned(spark, data_dir).sales


IDENTIFIED_SALES_SQL = with_cleaning("SELECT * FROM identified")


def identified_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sale lines of known customers."""
    return cleaned(spark, data_dir).identified


CLEANING_AUDIT_SQL = with_cleaning(
    """
SELECT r.raw_rows, r.raw_rows - t.distinct_rows AS duplicates_removed, t.return_rows, t.sale_rows,
       t.quantity_removed, t.price_removed, f.price_cap, c.rows_capped, s.descriptions_filled,
       s.descriptions_null, s.guest_rows,
       CASE WHEN s.sales_rows > 0
            THEN floor((s.guest_rows * 20000 + s.sales_rows) / (2 * s.sales_rows)) / 100.0 END AS guest_pct,
       s.identified_rows
FROM (SELECT CAST(count(*) AS BIGINT) AS raw_rows FROM invoice_lines) r
CROSS JOIN (SELECT CAST(count(*) AS BIGINT) AS distinct_rows,
                   CAST(count(*) FILTER (WHERE is_return = 1) AS BIGINT) AS return_rows,
                   CAST(count(*) FILTER (WHERE is_return = 0) AS BIGINT) AS sale_rows,
                   CAST(count(*) FILTER (WHERE is_return = 0 AND NOT coalesce(quantity > 0, false)) AS BIGINT)
                       AS quantity_removed,
                   CAST(count(*) FILTER (WHERE is_return = 0 AND quantity > 0
                                         AND NOT coalesce(unit_price >= 0.01, false)) AS BIGINT)
                       AS price_removed
            FROM tagged) t
CROSS JOIN fence f
CROSS JOIN (SELECT CAST(count(*) AS BIGINT) AS rows_capped
            FROM priced p CROSS JOIN fence f2 WHERE p.unit_price > f2.price_cap) c
CROSS JOIN (SELECT CAST(count(*) AS BIGINT) AS sales_rows,
                   CAST(count(*) FILTER (WHERE was_null AND description IS NOT NULL) AS BIGINT)
                       AS descriptions_filled,
                   CAST(count(*) FILTER (WHERE description IS NULL) AS BIGINT) AS descriptions_null,
                   CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS guest_rows,
                   CAST(count(*) FILTER (WHERE customer_id IS NOT NULL) AS BIGINT) AS identified_rows
            FROM filled) s
"""
)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of counts for every cleaning step."""
    return ops.cleaning_audit(_lines(spark, data_dir), tables=cleaned(spark, data_dir))
