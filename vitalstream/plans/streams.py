"""Streaming jobs: each runs a checkpointed query over a topic until the input
available now is consumed, then returns what its sink holds.

Topics here are folder topics (see ``vitalstream.sources.transport``); a Kafka
``Transport`` works the same way where the Kafka connector is installed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.operators import training as TR
from vitalstream.operators.forest import NodeForest
from vitalstream.operators.messages import once_per_record
from vitalstream.operators.recent import chart_series
from vitalstream.plans.common import ID, forest_of, spec_of
from vitalstream.plans.model import fitted_model, holdout_messages, written_split
from vitalstream.plans.scoring import score_valid_records
from vitalstream.session import query_session, work_dir
from vitalstream.sources import fs
from vitalstream.sources.transport import BROKER_COLUMNS, BROKER_SCHEMA, Transport, publish, read_stream
from vitalstream.spec import RecordSpec
from vitalstream.streaming import monitor as MON
from vitalstream.streaming.scoring import (
    ScoringOutputs, read_outputs, run_available, scored_columns, skip_present, start_scoring,
)
from vitalstream.streaming.state import new_records, remembered

AVAILABLE_NOW = {"availableNow": True}


# ---------------------------------------------------------------- topic in, files out


def _append_new(stream: DataFrame, out_dir: str, folder: str) -> None:
    """Append the rows of each broker record once to ``out_dir/folder``, one sub-folder per micro-batch."""
    def process(batch: DataFrame, batch_id: int) -> None:
        once_per_record(new_records(batch, batch_id, f"{out_dir}/received")).write.mode("overwrite").parquet(f"{out_dir}/{folder}/batch={batch_id:012d}")

    run_available(MON.each_batch(stream, process, f"{out_dir}/checkpoint", AVAILABLE_NOW))


def read_input_stream(spark: SparkSession, source: Transport, out_dir: str, starting: str = "earliest",
                      max_per_trigger: int | None = None, state_partitions: int | None = None) -> DataFrame:
    """Subscribe to the input topic, tolerate lost offsets, and land each broker
    record once with key and value as text; returns the landed rows.

    ``starting='latest'`` leaves out what the topic holds at the first start."""
    session = query_session(spark, state_partitions)
    if starting == "latest" and source.is_folder:
        skip_present(read_stream(session, source), f"{out_dir}/checkpoint")
    stream = read_stream(session, source, starting=starting, max_per_trigger=max_per_trigger)
    _append_new(stream.select(*BROKER_COLUMNS), out_dir, "rows")
    if not fs.exists(spark, f"{out_dir}/rows"):
        return spark.createDataFrame([], "partition int, offset long, key string, value string, timestamp timestamp")
    return spark.read.schema(BROKER_SCHEMA).parquet(f"{out_dir}/rows").select(
        "partition", "offset", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"), "timestamp")


def write_prediction_stream(spark: SparkSession, source: Transport, out_dir: str,
                            max_per_trigger: int | None = None, state_partitions: int | None = None) -> DataFrame:
    """Append each prediction record once to a folder, key and value unchanged; returns the folder's rows."""
    stream = read_stream(query_session(spark, state_partitions), source, max_per_trigger=max_per_trigger)
    _append_new(stream.select(*BROKER_COLUMNS), out_dir, "sink")
    if not fs.exists(spark, f"{out_dir}/sink"):
        return spark.createDataFrame([], "key string, value string")
    return spark.read.schema(BROKER_SCHEMA).parquet(f"{out_dir}/sink").select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


# ---------------------------------------------------------------- scoring


def scoring_outputs(out_dir: str, quarantine: bool = True) -> ScoringOutputs:
    return ScoringOutputs(
        predictions=Transport.folder(f"{out_dir}/predictions", "clinical_predictions"),
        scored_path=f"{out_dir}/scored", quarantine_path=f"{out_dir}/quarantine" if quarantine else None,
        rejected_path=f"{out_dir}/rejected" if quarantine else None)


def run_scoring(spark: SparkSession, source: Transport, scorer, spec: RecordSpec, out_dir: str, *,
                starting: str = "earliest", max_per_trigger: int | None = None,
                state_partitions: int | None = None) -> ScoringOutputs:
    """Run the scoring stream over what the topic holds now (resuming from the
    checkpoint under ``out_dir`` when there is one) and stop cleanly."""
    outputs = scoring_outputs(out_dir)
    q = start_scoring(spark, source, outputs, scorer, spec, f"{out_dir}/checkpoint", starting=starting,
                      max_per_trigger=max_per_trigger, trigger=AVAILABLE_NOW, state_partitions=state_partitions)
    run_available(q)
    return outputs


def scored_rows(spark: SparkSession, outputs: ScoringOutputs, spec: RecordSpec) -> DataFrame:
    if not fs.exists(spark, outputs.scored_path):
        schema = ", ".join(f"{c} {t}" for c, t in _scored_schema(spec))
        return spark.createDataFrame([], schema)
    return read_outputs(spark, outputs.scored_path).select(*scored_columns(spec))


def _scored_schema(spec: RecordSpec) -> list[tuple[str, str]]:
    cols = [("partition", "int"), ("offset", "bigint"), ("key", "string")]
    cols += [(f.name, f.spark_type.simpleString()) for f in spec.ordered if f.role != "label"]
    cols += [("predicted_death_event", "int"), ("death_probability", "double")]
    if spec.label is not None:
        cols.append((spec.label.output_field, "int"))
    return cols


def score_message_stream(spark: SparkSession, source: Transport, forest: NodeForest, spec: RecordSpec,
                         out_dir: str, state_partitions: int | None = None) -> DataFrame:
    """Score the input topic as a stream with the saved forest; returns the
    scored rows (the prediction messages are in ``out_dir/predictions``)."""
    return scored_rows(spark, run_scoring(spark, source, forest, spec, out_dir, state_partitions=state_partitions),
                       spec)


def stream_quarantine(spark: SparkSession, outputs: ScoringOutputs) -> DataFrame:
    if not fs.exists(spark, outputs.quarantine_path):
        return spark.createDataFrame([], "partition int, offset bigint, key string, reason string")
    return read_outputs(spark, outputs.quarantine_path).select("partition", "offset", "key", "reason")


def stream_rejected(spark: SparkSession, outputs: ScoringOutputs) -> DataFrame:
    """Usable messages the scoring stream rejected, with the first invalid feature."""
    if not outputs.rejected_path or not fs.exists(spark, outputs.rejected_path):
        return spark.createDataFrame([], "partition int, offset bigint, key string, first_bad_field string, "
                                         "kind string, bad_fields int")
    return read_outputs(spark, outputs.rejected_path).select(
        "partition", "offset", "key", "first_bad_field", "kind", "bad_fields")


def holdout_replay_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the holdout as float-formatted messages, score them through the
    checkpointed stream, and put each stream probability beside the batch
    score of the same record."""
    spec = spec_of(spark, tables_dir)
    forest = forest_of(spark, tables_dir)
    base = work_dir(spark, "holdout-replay")
    msgs = holdout_messages(spark, tables_dir, as_floats=True).persist()
    topic = Transport.folder(f"{base}/input", "clinical_input")
    publish(msgs.select(F.col("msg_key").alias("key"), "value"), topic)
    streamed = score_message_stream(spark, topic, forest, spec, f"{base}/run",
                                    state_partitions=spark.sparkContext.defaultParallelism)
    keys = msgs.select(ID, F.col("msg_key"))
    batch = score_valid_records(spark, tables_dir).select(ID, F.col("probability").alias("batch_probability"))
    out = streamed.select(F.col("key").alias("msg_key"), F.col("death_probability").alias("stream_probability"),
                          "predicted_death_event") \
        .join(keys, "msg_key").join(batch, ID, "left") \
        .select(ID, "msg_key", "stream_probability", "batch_probability", "predicted_death_event")
    path = f"{base}/compared"
    out.write.mode("overwrite").parquet(path)
    msgs.unpersist()
    return spark.read.parquet(path)


def scheduled_retrain_and_serve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole chain in scheduler order: split, train and save the forest,
    start the scorer on the input topic with the saved model, publish the
    holdout to the topic, wait until every message is scored, stop the scorer.

    Returns one row per scored holdout message: msg_key, record_id, actual
    label, the new model's class and probability."""
    spec = spec_of(spark, tables_dir)
    written_split(spark, tables_dir, fresh=True)
    fit = fitted_model(spark, tables_dir, fresh=True)
    scorer = TR.PipelineScorer(TR.load_model(fit.path))
    base = work_dir(spark, "retrain-serve")
    topic = Transport.folder(f"{base}/input", "clinical_input")
    # A file stream needs its folder to exist before it starts.
    spark.createDataFrame([], "key binary, value binary").write.mode("overwrite").parquet(f"{topic.path}/batch=empty")
    outputs = scoring_outputs(f"{base}/run")
    q = start_scoring(spark, topic, outputs, scorer, spec, f"{base}/run/checkpoint",
                      trigger={"processingTime": "1 second"},
                      state_partitions=spark.sparkContext.defaultParallelism)
    try:
        msgs = holdout_messages(spark, tables_dir).persist()
        publish(msgs.select(F.col("msg_key").alias("key"), "value"), topic)
        q.processAllAvailable()
    finally:
        q.stop()
    if q.exception() is not None:
        raise RuntimeError(f"scorer failed: {q.exception()}")
    scored = scored_rows(spark, outputs, spec)
    out = scored.select(F.col("key").alias("msg_key"), F.col(spec.label.output_field).alias("actual_death_event"),
                        "predicted_death_event", "death_probability") \
        .join(msgs.select(ID, "msg_key"), "msg_key")
    path = f"{base}/served"
    out.select("msg_key", ID, "actual_death_event", "predicted_death_event", "death_probability") \
        .write.mode("overwrite").parquet(path)
    msgs.unpersist()
    return spark.read.parquet(path)


def scoring_latency(spark: SparkSession, source: Transport, forest: NodeForest, spec: RecordSpec,
                    out_dir: str, max_per_trigger: int | None = None, state_partitions: int | None = None) -> DataFrame:
    """Per scored message: input broker timestamp, time its prediction was
    written and the latency in seconds between them.

    Without ``max_per_trigger`` a backlog is one micro-batch, however large."""
    run_scoring(spark, source, forest, spec, out_dir, max_per_trigger=max_per_trigger, state_partitions=state_partitions)
    rows = read_outputs(spark, f"{out_dir}/scored")
    return rows.select("partition", "offset", "key", "input_timestamp", "scored_at",
                       ((F.unix_micros("scored_at") - F.unix_micros("input_timestamp")) / 1e6)
                       .alias("latency_seconds"))


# ---------------------------------------------------------------- monitoring


def _predictions(spark: SparkSession, source: Transport, max_per_trigger: int | None, state_partitions: int | None) -> DataFrame:
    return read_stream(query_session(spark, state_partitions), source, max_per_trigger=max_per_trigger)


def stream_last_n(spark: SparkSession, source: Transport, out_dir: str, n: int = 50, max_per_trigger: int | None = None,
                  totals: bool = False, state_partitions: int | None = None) -> DataFrame:
    """Keep the latest ``n`` prediction messages across micro-batches; returns them."""
    run_available(MON.start_last_n(_predictions(spark, source, max_per_trigger, state_partitions), f"{out_dir}/latest", f"{out_dir}/checkpoint",
                                   n=n, trigger=AVAILABLE_NOW, received=f"{out_dir}/received" if totals else None))
    return MON.read_state(spark, f"{out_dir}/latest", MON.LAST_N)


def monitor_recent_predictions(spark: SparkSession, source: Transport, out_dir: str, n: int = 50,
                               max_per_trigger: int | None = None, state_partitions: int | None = None) -> DataFrame:
    """The monitor's view: the latest ``n`` predictions numbered by arrival
    beside their actual outcomes, with the two chart series; ``received_total``
    tells how many messages came in."""
    snap = stream_last_n(spark, source, out_dir, n=n, max_per_trigger=max_per_trigger, totals=True,
                         state_partitions=state_partitions)
    series = chart_series(MON.numbered(snap))
    return series.select("position", "partition", "offset", "id", "predicted_death_event", "death_probability",
                         "actual_death_event", "actual_filled", "above_threshold")


def received_total(spark: SparkSession, out_dir: str) -> int:
    return sum(r.messages for r in remembered(spark, f"{out_dir}/received").collect())


def stream_message_count(spark: SparkSession, sources: list[Transport], out_dir: str,
                         max_per_trigger: int | None = None, state_partitions: int | None = None) -> DataFrame:
    """Running total of broker records received per topic, malformed ones included."""
    streams = [_predictions(spark, s, max_per_trigger, state_partitions) for s in sources]
    run_available(MON.start_message_counts(reduce(DataFrame.unionByName, streams), f"{out_dir}/received", f"{out_dir}/checkpoint", AVAILABLE_NOW))
    return remembered(spark, f"{out_dir}/received")


def stream_confusion_counts(spark: SparkSession, source: Transport, out_dir: str,
                            max_per_trigger: int | None = None, state_partitions: int | None = None) -> DataFrame:
    """Predicted against actual counts maintained as the prediction stream runs."""
    run_available(MON.start_confusion_counts(_predictions(spark, source, max_per_trigger, state_partitions), f"{out_dir}/confusion",
                                             f"{out_dir}/checkpoint", AVAILABLE_NOW))
    return MON.read_state(spark, f"{out_dir}/confusion/counts", MON.CONFUSION)


def stream_latest_per_key(spark: SparkSession, source: Transport, out_dir: str,
                          max_per_trigger: int | None = None, state_partitions: int | None = None) -> DataFrame:
    """Latest prediction per message key, kept up to date as the stream runs."""
    run_available(MON.start_latest_per_key(_predictions(spark, source, max_per_trigger, state_partitions), f"{out_dir}/latest",
                                           f"{out_dir}/checkpoint", AVAILABLE_NOW))
    return MON.read_latest_per_key(spark, f"{out_dir}/latest")


def stream_death_alerts(spark: SparkSession, source: Transport, out_dir: str,
                        max_per_trigger: int | None = None, state_partitions: int | None = None) -> DataFrame:
    """One alert whenever a key's predicted outcome turns to death; returns all alerts so far."""
    run_available(MON.start_alerts(_predictions(spark, source, max_per_trigger, state_partitions), f"{out_dir}/run",
                                   f"{out_dir}/checkpoint", AVAILABLE_NOW))
    if not fs.exists(spark, f"{out_dir}/run/alerts"):
        return spark.createDataFrame([], MON.ALERTS)
    return read_outputs(spark, f"{out_dir}/run/alerts")
