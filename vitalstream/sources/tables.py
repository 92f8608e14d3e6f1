"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalstream.spec import RecordSpec


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_spec(spark: SparkSession, tables_dir: str) -> RecordSpec:
    """The record spec stored beside the tables as ``record_fields``."""
    return RecordSpec.from_table(read_table(spark, tables_dir, "record_fields"))
