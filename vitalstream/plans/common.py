"""Shared inputs of the jobs: tables, record spec, saved forest and fitted model.

Table reads are spread over the session's task slots when a file cannot be
split finely enough (decoding and scoring are CPU-bound); large inputs are
left as scanned.

Loading the forest (a bounded node table, collected once and broadcast) and
fitting the model are the expensive set-up steps, so both are kept and shared
by the jobs of one Spark application until their table changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalstream.operators.forest import NodeForest
from vitalstream.operators.messages import decode_predictions
from vitalstream.session import spread
from vitalstream.sources import fs
from vitalstream.sources.tables import read_spec, read_table, table_path
from vitalstream.spec import RecordSpec

RECORDS = "clinical_records"
INPUTS = "input_messages"
PREDICTIONS = "prediction_messages"
FOREST = "forest_nodes"
FIELDS = "record_fields"
ID = "record_id"

_FORESTS: dict[tuple, NodeForest] = {}
_SPECS: dict[tuple, RecordSpec] = {}


def table_key(spark: SparkSession, tables_dir: str, name: str) -> tuple:
    """Names a table as it is now: what was made from it is stale once the key differs."""
    path = table_path(tables_dir, name)
    return spark.sparkContext.applicationId, path, fs.version(spark, path)


def spec_of(spark: SparkSession, tables_dir: str) -> RecordSpec:
    k = table_key(spark, tables_dir, FIELDS)
    if k not in _SPECS:
        _SPECS[k] = read_spec(spark, tables_dir)
    return _SPECS[k]


def forest_of(spark: SparkSession, tables_dir: str) -> NodeForest:
    """The saved forest of the data folder, loaded once per version of its table."""
    k = table_key(spark, tables_dir, FOREST)
    if k not in _FORESTS:
        _FORESTS[k] = NodeForest(spark, read_table(spark, tables_dir, FOREST))
    return _FORESTS[k]


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, RECORDS))


def inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, INPUTS))


def predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, PREDICTIONS))


def decoded_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction messages decoded with the monitor's defaults, one row per broker record."""
    return decode_predictions(predictions(spark, tables_dir))
