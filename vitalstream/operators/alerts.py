"""Alerts: messages at which the predicted outcome of a key turns to death.

A message is compared with the one before it of the same key in the same topic
partition.  One key can take a large share of a topic, so its messages are
compared within ranges of offsets; only the last prediction of each range is
passed on to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ["topic", "partition", "key"]
# Offsets compared together.
WIDTH = 1 << 16


def last_predictions(rows: DataFrame) -> DataFrame:
    """The last prediction of every key in every topic partition."""
    last = F.max(F.struct("offset", "predicted_death_event")).alias("last")
    return rows.groupBy(*KEY).agg(last).select(*KEY, "last.offset", "last.predicted_death_event")


def alerts(decoded: DataFrame, earlier: DataFrame | None = None, width: int = WIDTH) -> DataFrame:
    """``partition, offset, key, death_probability`` of every message that
    predicts death after one that did not, or as the first of its key.

    ``decoded`` holds one row per message with a key; ``earlier`` is the
    result of ``last_predictions`` over the messages before them.
    """
    columns = [*KEY, "offset", "predicted_death_event"]
    ranged = decoded.select(*columns, "death_probability", F.floor(F.col("offset") / width).alias("range"))
    within = Window.partitionBy(*KEY, "range").orderBy("offset")
    compared = ranged.withColumn("before", F.lag("predicted_death_event").over(within))

    last = ranged.groupBy(*KEY, "range").agg(F.max(F.struct("offset", "predicted_death_event")).alias("last"))
    lasts = last.select(*KEY, "range", F.col("last.predicted_death_event").alias("passed"))
    if earlier is not None:
        lasts = lasts.unionByName(earlier.select(*KEY, F.lit(-1).cast("long").alias("range"), F.col("predicted_death_event").alias("passed")))
    passed = lasts.withColumn("passed", F.lag("passed").over(Window.partitionBy(*KEY).orderBy("range"))).where("range >= 0 and passed is not null")
    turned = compared.where("predicted_death_event = 1 and coalesce(before, 0) = 0")
    # only the first message of a range looks at the ranges before
    first = turned.where("before is null").join(passed, [*KEY, "range"], "left").where("coalesce(passed, 0) = 0")
    result = ["partition", "offset", "key", "death_probability"]
    return turned.where("before = 0").select(*result).unionByName(first.select(*result))
