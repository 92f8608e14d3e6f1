"""The scoring stream: input topic in, keyed prediction messages out.

Each micro-batch is decoded, validated, scored and encoded by the same
functions as the batch job (``score_records``), so stream and batch agree row
for row.  The micro-batch is handled in ``foreachBatch``: one checkpointed
read feeds the prediction topic, an optional scored table and an optional
quarantine of undecodable messages.  Every folder output of batch ``n`` goes to
its own ``batch=<n>`` sub-folder and is overwritten when the batch is replayed
after a failure, so folder outputs are exactly-once; Kafka output is
at-least-once.

A Kafka topic holds each broker record once, and scoring it keeps no state.  A
folder topic can hold copies, landed at any time: records that an earlier
micro-batch has are left out, by intervals of offsets kept beside the
checkpoint's own files (``vitalstream.streaming.state``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalstream.operators.messages import (
    decode_inputs, encode_prediction, once_per_record, rejected_rows, scorable_inputs, unusable_rows,
    valid_rows,
)
from vitalstream.session import query_session, spread
from vitalstream.sources import fs
from vitalstream.sources.transport import Transport, land, read_stream
from vitalstream.spec import RecordSpec
from vitalstream.streaming.state import new_records

SCORED_COLUMNS = ["partition", "offset", "key"]


def score_valid(valid: DataFrame, spec: RecordSpec, scorer) -> DataFrame:
    """Score valid decoded rows and add ``value``, the prediction message text."""
    scored = scorer.score(valid, spec.feature_names, probability_col="death_probability",
                          prediction_col="predicted_death_event")
    return scored.withColumn("value", encode_prediction(spec))


def score_records(records: DataFrame, spec: RecordSpec, scorer, dedupe: bool = True) -> DataFrame:
    """Decode, validate and score landed input records (batch or micro-batch).

    One row per broker record whose value is a JSON object with every feature
    valid: topic, partition, offset, timestamp, key, the typed non-label
    fields, predicted_death_event, death_probability, the actual label under
    its output name, and ``value``: the prediction message text.
    """
    return score_valid(scorable_inputs(records, spec, dedupe=dedupe), spec, scorer)


def scored_columns(spec: RecordSpec) -> list[str]:
    """Columns of a scored table, in order."""
    cols = SCORED_COLUMNS + [f.name for f in spec.ordered if f.role != "label"]
    cols += ["predicted_death_event", "death_probability"]
    if spec.label is not None:
        cols.append(spec.label.output_field)
    return cols


@dataclass(frozen=True)
class ScoringOutputs:
    """Where a scoring run writes: the prediction topic, and optionally a
    scored table folder, a quarantine folder for undecodable messages and a
    folder for usable messages rejected for an invalid feature."""

    predictions: Transport
    scored_path: str | None = None
    quarantine_path: str | None = None
    rejected_path: str | None = None


def skip_present(stream: DataFrame, checkpoint: str) -> None:
    """Let a new checkpoint of a folder topic start after the files present now.

    They are listed into the checkpoint and never read.  A skip that was
    stopped partway is done again.
    """
    spark = stream.sparkSession
    begun, done = f"{checkpoint}/skip-begun", f"{checkpoint}/skip-done"
    if fs.exists(spark, done) or fs.exists(spark, f"{checkpoint}/commits") and not fs.exists(spark, begun):
        return
    fs.make_dir(spark, begun)
    run_available(stream.writeStream.foreachBatch(lambda records, batch_id: None)
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    fs.make_dir(spark, done)


def write_batch(records: DataFrame, batch_id: int, spec: RecordSpec, scorer, outputs: ScoringOutputs,
                received: str | None = None) -> None:
    """Score one micro-batch and write every output.  With ``received``, the folder of the
    records scored so far, copies are dropped, also those of earlier micro-batches."""
    label = f"{batch_id:012d}"
    records = spread(records).persist()
    if records.isEmpty():  # nothing to write
        records.unpersist()
        return
    # One decode feeds the scored, rejected and quarantined rows.
    if received:
        decoded = once_per_record(decode_inputs(new_records(records, batch_id, received), spec))
    else:
        decoded = decode_inputs(records, spec)
    decoded = decoded.persist()
    scored = score_valid(valid_rows(decoded, spec), spec, scorer).persist()
    try:
        messages = scored.select(
            F.col("key"), F.col("value"), F.lit(outputs.predictions.topic).alias("topic"),
            F.col("partition"), F.col("offset"), F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"))
        if outputs.predictions.is_folder:
            land(messages, outputs.predictions, label)
        else:
            messages.select(F.col("key").cast("binary"), F.col("value").cast("binary")) \
                .write.format("kafka").options(**outputs.predictions.options) \
                .option("topic", outputs.predictions.topic).save()
        if outputs.scored_path:
            model = ["model"] if "model" in scored.columns else []
            scored.select(*scored_columns(spec), *model, F.col("timestamp").alias("input_timestamp"),
                          F.current_timestamp().alias("scored_at")) \
                .write.mode("overwrite").parquet(f"{outputs.scored_path}/batch={label}")
        if outputs.quarantine_path:
            unusable_rows(decoded).drop("topic").write.mode("overwrite") \
                .parquet(f"{outputs.quarantine_path}/batch={label}")
        if outputs.rejected_path:
            rejected_rows(decoded, spec).drop("topic").write.mode("overwrite") \
                .parquet(f"{outputs.rejected_path}/batch={label}")
    finally:
        scored.unpersist()
        decoded.unpersist()
        records.unpersist()


def start_scoring(spark: SparkSession, source: Transport, outputs: ScoringOutputs, scorer, spec: RecordSpec,
                  checkpoint: str, *, starting: str = "earliest", max_per_trigger: int | None = None,
                  trigger: dict | None = None,
                  fail_on_data_loss: bool = False, state_partitions: int | None = None) -> StreamingQuery:
    """Start the scoring query; it resumes from ``checkpoint`` when one exists.

    ``starting='latest'`` skips what the topic holds when the checkpoint is
    new (see ``skip_present`` for a folder topic).  ``trigger`` takes ``DataStreamWriter.trigger`` keywords,
    e.g. ``{"availableNow": True}`` or ``{"processingTime": "5 seconds"}``.
    ``state_partitions`` sets the number of shuffle partitions of the
    micro-batches (see ``query_session``).
    """
    qs = query_session(spark, state_partitions)

    def build() -> DataFrame:
        return read_stream(qs, source, starting=starting, max_per_trigger=max_per_trigger,
                           fail_on_data_loss=fail_on_data_loss)

    received = f"{checkpoint}/received" if source.is_folder else None
    if starting == "latest" and source.is_folder:
        skip_present(read_stream(qs, source), checkpoint)

    writer = build().writeStream.foreachBatch(
        lambda df, batch_id: write_batch(df, batch_id, spec, scorer, outputs, received)) \
        .option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def run_available(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish, however long its backlog
    takes unless ``timeout_s`` is given; raise if it failed."""
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError("streaming query did not finish in time")
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def read_outputs(spark: SparkSession, path: str) -> DataFrame:
    """All batches written to a folder output, without the batch column."""
    df = spark.read.parquet(path)
    return df.drop("batch") if "batch" in df.columns else df
