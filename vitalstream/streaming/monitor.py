"""Monitoring streams over the prediction topic.

Every job handles its micro-batches in turn and keeps its result as state in
folders beside the checkpoint (``vitalstream.streaming.state``).  A broker
record counts once, however late a copy of it is landed, and a micro-batch
that is run again after a stop changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalstream.operators.alerts import alerts, last_predictions
from vitalstream.operators.messages import decode_predictions
from vitalstream.operators.metrics import confusion
from vitalstream.operators.recent import ARRIVAL, last_n, latest_per_key, merge_latest
from vitalstream.streaming.state import KeyedRows, Tables, new_records

LAST_N = "partition int, offset long, timestamp timestamp, id string, predicted_death_event int, death_probability double, actual_death_event int"
LATEST = "key string, messages long, partition int, offset long, predicted_death_event int, death_probability double, actual_death_event int"
CONFUSION = "predicted_death_event int, actual_death_event int, messages long"
ALERTS = "partition int, offset long, key string, death_probability double"


def each_batch(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Start a query that passes every micro-batch with rows, persisted, to ``process``."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                process(batch, batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def start_last_n(predictions: DataFrame, path: str, checkpoint: str, n: int = 50, trigger: dict | None = None,
                 received: str | None = None) -> StreamingQuery:
    """Keep the latest ``n`` decoded prediction messages (arrival order: timestamp, partition, offset).

    Malformed messages are skipped.  A copy of a message is either among the
    latest, where equal rows count once, or too old to matter.  With
    ``received``, all messages are counted there, malformed ones included.
    """
    columns = [c.split()[0] for c in LAST_N.split(", ")]

    def process(batch: DataFrame, batch_id: int) -> None:
        tables = Tables(batch.sparkSession, path)
        fresh, before = last_n(decode_predictions(batch), n).select(*columns), tables.newest(before=batch_id)
        if before is not None:
            fresh = last_n(fresh.unionByName(before).distinct(), n).select(*columns)
        tables.write(fresh, batch_id)
        if received:
            new_records(batch, batch_id, received)

    return each_batch(predictions, process, checkpoint, trigger)


def start_latest_per_key(predictions: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per non-null message key: messages so far and the fields of its latest message."""
    def process(batch: DataFrame, batch_id: int) -> None:
        new = new_records(batch, batch_id, f"{path}/received")
        KeyedRows(batch.sparkSession, path, merge_latest).write(latest_per_key(decode_predictions(new)), batch_id)

    return each_batch(predictions, process, checkpoint, trigger)


def read_latest_per_key(spark: SparkSession, path: str) -> DataFrame:
    rows = KeyedRows(spark, path, merge_latest).read()
    return spark.createDataFrame([], LATEST) if rows is None else rows.select(*[c.split()[0] for c in LATEST.split(", ")])


def start_confusion_counts(predictions: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running (predicted, actual) counts over labelled decoded messages."""
    def process(batch: DataFrame, batch_id: int) -> None:
        tables = Tables(batch.sparkSession, f"{path}/counts")
        counts = confusion(decode_predictions(new_records(batch, batch_id, f"{path}/received")), "predicted_death_event", "actual_death_event")
        before = tables.newest(before=batch_id)
        if before is not None:
            counts = counts.unionByName(before).groupBy("predicted_death_event", "actual_death_event").agg(F.sum("messages").alias("messages"))
        tables.write(counts, batch_id)

    return each_batch(predictions, process, checkpoint, trigger)


def start_message_counts(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Count the broker records of each topic, whatever their value; ``state.remembered`` reads the counts."""
    def process(batch: DataFrame, batch_id: int) -> None:
        new_records(batch, batch_id, path)

    return each_batch(records, process, checkpoint, trigger)


def start_alerts(predictions: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append an alert to ``path/alerts`` whenever the predicted outcome of a key turns to death.

    Each key's last prediction is kept, so neither the cut between
    micro-batches nor a restart adds or loses an alert.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        known = KeyedRows(batch.sparkSession, f"{path}/last", last_predictions)
        new = decode_predictions(new_records(batch, batch_id, f"{path}/received")).where("key is not null").persist()
        alerts(new, known.read(before=batch_id)).write.mode("overwrite").parquet(f"{path}/alerts/batch={batch_id:012d}")
        known.write(last_predictions(new), batch_id)
        new.unpersist()

    return each_batch(predictions, process, checkpoint, trigger)


def read_state(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest table under ``path``; empty if no micro-batch had rows for it."""
    table = Tables(spark, path).newest()
    return spark.createDataFrame([], schema) if table is None else table.select(*[c.split()[0] for c in schema.split(", ")])


def numbered(snapshot: DataFrame) -> DataFrame:
    """Positions 1..N rising with arrival over a last-N snapshot (N rows)."""
    return snapshot.withColumn("position", F.row_number().over(Window.orderBy(*ARRIVAL)).cast("int"))
