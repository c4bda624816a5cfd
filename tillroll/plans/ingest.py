"""Ingest and export queries: exported text to typed lines, a stored typed copy
reused across runs, and identified sales written as header CSV."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tillroll import session
from tillroll.plans.cleaning import cleaned
from tillroll.schema import MONEY, STORED_LINE_SCHEMA
from tillroll.sources import tables, text
from pyspark.sql import types as T

# Typed columns of identified sales as written to and read back from CSV.
IDENTIFIED_SALES_SCHEMA = T.StructType(
    STORED_LINE_SCHEMA.fields
    + [T.StructField("is_guest", T.IntegerType()), T.StructField("line_revenue", MONEY)]
)


def folder_tag(data_dir: str) -> str:
    """A short stable name for a table folder, so stored outputs of different
    inputs never collide."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


CSV_SCAN_SQL = """
WITH c AS (
    SELECT invoice_no, stock_code, description, country,
           CASE WHEN trim(quantity) IN ('', 'nan', 'NaN', 'NA', 'N/A', 'null', 'NULL') THEN NULL
                ELSE trim(quantity) END AS q,
           CASE WHEN trim(unit_price) IN ('', 'nan', 'NaN', 'NA', 'N/A', 'null', 'NULL') THEN NULL
                ELSE trim(unit_price) END AS p,
           CASE WHEN trim(customer_id) IN ('', 'nan', 'NaN', 'NA', 'N/A', 'null', 'NULL') THEN NULL
                ELSE trim(customer_id) END AS cid,
           CASE WHEN trim(invoice_date) IN ('', 'nan', 'NaN', 'NA', 'N/A', 'null', 'NULL') THEN NULL
                ELSE trim(invoice_date) END AS d
    FROM landed_lines
),
v AS (
    SELECT *,
           CASE WHEN regexp_full_match(q, '[+-]?[0-9]+') THEN TRY_CAST(ltrim(q, '+') AS BIGINT) END AS qv,
           CASE WHEN regexp_full_match(p, '[+-]?[0-9]+([.][0-9]{0,4})?') THEN TRY_CAST(p AS DECIMAL(18,4)) END AS pv,
           CASE WHEN regexp_full_match(cid, '[0-9]+([.]0)?')
                THEN TRY_CAST(regexp_replace(cid, '[.]0$', '') AS BIGINT) END AS cv,
           CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(d, '%Y-%m-%d %H:%M:%S') END AS dv
    FROM c
)
SELECT nullif(invoice_no, '') AS invoice_no, nullif(stock_code, '') AS stock_code,
       nullif(description, '') AS description, qv AS quantity, dv AS invoice_ts, pv AS unit_price,
       cv AS customer_id, nullif(country, '') AS country
FROM v
WHERE (q IS NULL OR qv IS NOT NULL) AND (p IS NULL OR pv IS NOT NULL)
  AND (cid IS NULL OR cv IS NOT NULL) AND (d IS NULL OR dv IS NOT NULL)
"""


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported text lines parsed into typed lines. Rows that do not parse are stored
    with their failing columns in the shared folder, under ``landed-quarantine``."""
    session.prepare(spark)
    scan = text.scan_landed(tables.landed_lines(spark, data_dir))
    target = session.shared_path(spark, "tillroll", f"landed-quarantine-{folder_tag(data_dir)}")
    scan.quarantine.write.mode("overwrite").parquet(target)
    return scan.lines


def load_or_materialize(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    """The stored typed copy of the landed lines, rebuilt only when missing or
    forced. The quarantine of each build is stored beside its version."""
    session.prepare(spark)
    target = session.shared_path(spark, "tillroll", f"landed-typed-{folder_tag(data_dir)}")
    scan = {}

    def build() -> DataFrame:
        scan["result"] = text.scan_landed(tables.landed_lines(spark, data_dir))
        return scan["result"].lines

    def keep_quarantine(version: str) -> None:
        scan["result"].quarantine.write.mode("errorifexists").parquet(f"{target}/quarantine-{version}")

    return text.load_or_materialize(spark, target, build, force=force, on_build=keep_quarantine).table


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identified sales written as header CSV to the shared folder, replacing
    the previous content, and read back with declared types."""
    target = session.shared_path(spark, "tillroll", f"identified-sales-csv-{folder_tag(data_dir)}")
    text.write_lines_csv(cleaned(spark, data_dir).identified, target)
    return text.read_lines_csv(spark, target, IDENTIFIED_SALES_SCHEMA)
