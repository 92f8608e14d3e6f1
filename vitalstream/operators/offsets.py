"""Sets of broker records as intervals of offsets.

Offsets within a topic partition are nearly dense, so a few intervals name
billions of records.  An interval is a row ``topic, partition, first, last``;
the intervals of a set neither overlap nor touch.  Offsets are sorted within
fixed ranges only, so a busy topic partition is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalstream.operators.messages import RECORD_ID

PART = ["topic", "partition"]
INTERVAL = "topic string, partition int, first long, last long"
# Offsets sorted together.
WIDTH = 1 << 18


def merged(intervals: DataFrame) -> DataFrame:
    """The set that ``intervals``, which may overlap or touch, make up together."""
    order = Window.partitionBy(*PART).orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = (reach.isNull() | (F.col("first") > reach + 1)).cast("long")
    runs = intervals.withColumn("apart", apart).withColumn("run", F.sum("apart").over(order))
    return runs.groupBy(*PART, "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def intervals_of(records: DataFrame, width: int = WIDTH) -> DataFrame:
    """The set of the records (``topic, partition, offset``; copies count once)."""
    ids = records.select(*RECORD_ID).distinct().withColumn("range", F.floor(F.col("offset") / width))
    place = F.row_number().over(Window.partitionBy(*PART, "range").orderBy("offset"))
    runs = ids.withColumn("run", F.col("offset") - place).groupBy(*PART, "range", "run") \
        .agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    return merged(runs.select(*PART, "first", "last"))


def size(intervals: DataFrame) -> DataFrame:
    """Records in the set, per topic: ``topic, messages``."""
    return intervals.groupBy("topic").agg(F.sum(F.col("last") - F.col("first") + 1).alias("messages"))


def inside(records: DataFrame, intervals: DataFrame, width: int = WIDTH) -> DataFrame:
    """Ids of the records that are in the set."""
    ids = records.select(*RECORD_ID).distinct()
    span = ids.groupBy(*PART).agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
    near = intervals.join(span, PART).select(*PART, F.greatest("first", "low").alias("offset"), F.least("last", "high").alias("last")).where("offset <= last")
    # an interval is cut where a range of offsets ends
    cut = near.withColumn("range", F.explode(F.sequence(F.floor(F.col("offset") / width), F.floor(F.col("last") / width)))) \
        .withColumn("offset", F.greatest("offset", F.col("range") * width))
    both = cut.unionByName(ids.withColumn("range", F.floor(F.col("offset") / width)), allowMissingColumns=True)
    # at one offset the interval comes before the record
    order = Window.partitionBy(*PART, "range").orderBy("offset", F.col("last").desc_nulls_last())
    return both.withColumn("reach", F.max("last").over(order)).where("last is null and reach >= offset").select(*RECORD_ID)
