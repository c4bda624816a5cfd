"""Readers for the stored Parquet tables.

Every reader declares its schema, so nothing is inferred and column pruning and
filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schema import PLAYBOOK_SCHEMA, STORED_LINE_SCHEMA, LANDED_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    df = spark.read.schema(schema).parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed invoice lines, as loaded, repeats included."""
    return _read(spark, table_path(data_dir, "invoice_lines"), STORED_LINE_SCHEMA)


def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported invoice lines with every field as text."""
    return _read(spark, table_path(data_dir, "landed_lines"), LANDED_SCHEMA)


def action_playbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """The versioned lookup of marketing actions per segment name."""
    return _read(spark, table_path(data_dir, "action_playbook"), PLAYBOOK_SCHEMA)
