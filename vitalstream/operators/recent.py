"""Recent-history views of a prediction stream: the latest N messages, keyed
latest state and daily summaries.

Arrival order is (timestamp, partition, offset).  The latest N rows come from a
top-N (each task keeps its own N best, then they are merged), never from a
full sort; positions are numbered on those N rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalstream.functions.time import utc_day

ARRIVAL = ["timestamp", "partition", "offset"]


def last_n(df: DataFrame, n: int, order: list[str] = ARRIVAL) -> DataFrame:
    """The last ``n`` rows in ``order`` (all if fewer) with ``position`` 1..n
    rising with arrival."""
    top = df.orderBy(*[F.col(c).desc() for c in order]).limit(n)
    # ``top`` holds at most n rows, so numbering them in one window is bounded.
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def chart_series(recent: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The two monitor series over numbered recent predictions: predicted
    against actual (null actual kept, plus a zero-filled copy) and probability
    against the threshold (strictly above)."""
    return recent.withColumn("actual_filled", F.coalesce(F.col("actual_death_event"), F.lit(0)).cast("int")) \
                 .withColumn("above_threshold", F.col("death_probability") > F.lit(threshold))


def recent_summary(decoded: DataFrame, n: int) -> DataFrame:
    """Over the last ``n`` decoded messages: rows, first and last arrival
    positions (1-based among all decoded messages) and whether any carries an
    actual outcome."""
    total = decoded.agg(F.count(F.lit(1)).alias("total"))
    recent = last_n(decoded, n).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.max(F.col("actual_death_event").isNotNull()), F.lit(False)).alias("any_actual"))
    # Two one-row results, combined without a join.
    both = recent.unionByName(total, allowMissingColumns=True)
    agg = both.agg(F.max("rows").alias("rows"), F.max("any_actual").alias("any_actual"), F.max("total").alias("total"))
    return agg.select(
        F.col("rows").cast("long").alias("rows"),
        F.when(F.col("rows") > 0, F.col("total") - F.col("rows") + 1).cast("long").alias("first_position"),
        F.when(F.col("rows") > 0, F.col("total")).cast("long").alias("last_position"),
        F.coalesce(F.col("any_actual"), F.lit(False)).alias("any_actual"))


def recent_accuracy(decoded: DataFrame, n: int) -> DataFrame:
    """Over the last ``n`` decoded messages: rows, labelled, correct and
    accuracy (correct / labelled, null when nothing is labelled)."""
    recent = last_n(decoded, n)
    lab = F.col("actual_death_event").isNotNull()
    agg = recent.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(lab.cast("long")).alias("labelled"),
        F.sum((lab & (F.col("predicted_death_event") == F.col("actual_death_event"))).cast("long")).alias("correct"))
    labelled = F.coalesce(F.col("labelled"), F.lit(0))
    correct = F.coalesce(F.col("correct"), F.lit(0))
    return agg.select(F.col("rows").cast("long"), labelled.cast("long").alias("labelled"),
                      correct.cast("long").alias("correct"),
                      F.when(labelled > 0, correct / labelled).alias("accuracy"))


def latest_per_key(decoded: DataFrame, key_col: str = "key") -> DataFrame:
    """Per non-null key: message count and the fields of its last message in
    arrival order.  ``max`` over a struct led by the arrival order is a
    combinable aggregate, so a hot key is reduced on the map side."""
    last = F.max(F.struct(*[F.col(c) for c in ARRIVAL],
                          F.col("predicted_death_event"), F.col("death_probability"), F.col("actual_death_event")))
    agg = decoded.where(F.col(key_col).isNotNull()).groupBy(key_col).agg(
        F.count(F.lit(1)).alias("messages"), last.alias("last"))
    return agg.select(
        F.col(key_col).alias("key"), "messages",
        F.col("last.partition").alias("partition"), F.col("last.offset").alias("offset"),
        F.col("last.predicted_death_event").alias("predicted_death_event"),
        F.col("last.death_probability").alias("death_probability"),
        F.col("last.actual_death_event").alias("actual_death_event"),
        F.col("last.timestamp").alias("last_timestamp"))


def merge_latest(rows: DataFrame) -> DataFrame:
    """One row per key from several results of ``latest_per_key`` over different messages."""
    last = ["last_timestamp", "partition", "offset", "predicted_death_event", "death_probability", "actual_death_event"]
    merged = rows.groupBy("key").agg(F.sum("messages").cast("long").alias("messages"), F.max(F.struct(*last)).alias("last"))
    return merged.select("key", "messages", *[F.col(f"last.{c}").alias(c) for c in last])


def daily_predictions(decoded: DataFrame) -> DataFrame:
    """Per UTC day of the broker timestamp: messages, predicted ones, mean
    probability (over messages that held one), labelled and actual ones."""
    return decoded.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum((F.col("predicted_death_event") == 1).cast("long")).alias("predicted_ones"),
        F.avg(F.when(F.col("has_probability"), F.col("death_probability"))).alias("mean_probability"),
        F.sum(F.col("actual_death_event").isNotNull().cast("long")).alias("labelled"),
        F.sum((F.col("actual_death_event") == 1).cast("long")).alias("actual_ones"))
