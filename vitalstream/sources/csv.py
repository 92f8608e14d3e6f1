"""Header CSV files: the labelled table's exchange format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_csv(df: DataFrame, path: str) -> None:
    """Write comma-separated text with one header line and no index column,
    replacing earlier output at ``path``.  Null is an empty cell, NaN is ``NaN``."""
    df.write.mode("overwrite").option("header", True).option("nullValue", "").option("nanValue", "NaN").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read header CSV with a declared schema, or infer column types in a
    separate pass over the data when no schema is given."""
    reader = spark.read.option("header", True).option("nullValue", "").option("nanValue", "NaN")
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def schema_report(df: DataFrame) -> list[tuple[int, str, str]]:
    """(position, column name, SQL type name) for each column."""
    return [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
