"""Streaming jobs over folder topics equal the batch answers and survive restarts."""

from __future__ import annotations


from pyspark.sql import functions as F

from datafolders import data_dir
from vitalstream.operators.messages import decode_predictions
from vitalstream.operators.recent import last_n, latest_per_key
from vitalstream.plans import streams as S
from vitalstream.plans.common import forest_of, inputs, predictions, spec_of
from vitalstream.sources import fs
from vitalstream.sources.transport import Transport, land, publish, read_batch
from vitalstream.streaming.scoring import score_records, scored_columns


def _land_chunks(df, path, topic, chunks):
    t = Transport.folder(path, topic)
    w = df.withColumn("__c", F.pmod(F.col("offset"), F.lit(chunks)))
    for i in range(chunks):
        land(w.where(F.col("__c") == i).drop("__c").coalesce(1), t, f"{i:04d}")
    return t


def test_stream_scoring_equals_batch_and_restart_adds_nothing(spark, scratch):
    d = data_dir("sf0.001")
    spec, forest = spec_of(spark, d), forest_of(spark, d)
    recs = inputs(spark, d)
    t = Transport.folder(f"{scratch}/in", "clinical_input")
    w = recs.withColumn("__c", F.pmod(F.col("offset"), F.lit(4)))
    for i in range(2):
        land(w.where(F.col("__c") == i).drop("__c").coalesce(1), t, f"{i:04d}")
    S.run_scoring(spark, t, forest, spec, f"{scratch}/run", max_per_trigger=1)
    for i in range(2, 4):
        land(w.where(F.col("__c") == i).drop("__c").coalesce(1), t, f"{i:04d}")
    S.run_scoring(spark, t, forest, spec, f"{scratch}/run", max_per_trigger=1)
    out = S.run_scoring(spark, t, forest, spec, f"{scratch}/run", max_per_trigger=1)
    streamed = S.scored_rows(spark, out, spec)
    batch = score_records(recs, spec, forest).select(*scored_columns(spec))
    assert streamed.count() == batch.count()
    assert streamed.subtract(batch).count() == 0 and batch.subtract(streamed).count() == 0
    msgs = decode_predictions(read_batch(spark, out.predictions))
    assert msgs.count() == batch.count()
    assert msgs.join(batch.select("partition", "offset", F.col("death_probability").alias("p")),
                     ["partition", "offset"]).where(F.col("p") != F.col("death_probability")).count() == 0


def test_latency_run_reads_a_backlog_in_bounded_micro_batches(spark, scratch):
    d = data_dir("sf0.001")
    spec, forest, recs = spec_of(spark, d), forest_of(spark, d), inputs(spark, d)
    t = _land_chunks(recs, f"{scratch}/in", "clinical_input", 3)
    rows = S.scoring_latency(spark, t, forest, spec, f"{scratch}/run", max_per_trigger=1)
    assert rows.count() == score_records(recs, spec, forest).count()
    assert len(fs.list_dirs(spark, f"{scratch}/run/scored")) == 3


def test_last_n_snapshot_equals_batch(spark, scratch):
    d = data_dir("odd")
    preds = predictions(spark, d)
    t = _land_chunks(preds, f"{scratch}/preds", "clinical_predictions", 3)
    snap = S.stream_last_n(spark, t, f"{scratch}/out", n=50, max_per_trigger=1)
    want = last_n(decode_predictions(preds), 50).select(*snap.columns)
    assert snap.count() == 50 and snap.subtract(want).count() == 0
    again = S.stream_last_n(spark, t, f"{scratch}/out", n=50, max_per_trigger=1)
    assert again.subtract(want).count() == 0


def test_monitor_counts_and_keyed_state(spark, scratch):
    d = data_dir("sf0.001")
    preds = predictions(spark, d)
    t = _land_chunks(preds, f"{scratch}/preds", "clinical_predictions", 3)
    decoded = decode_predictions(preds)
    keyed = S.stream_latest_per_key(spark, t, f"{scratch}/keyed", max_per_trigger=1)
    want = latest_per_key(decoded).select(*keyed.columns)
    assert keyed.subtract(want).count() == 0 and want.subtract(keyed).count() == 0
    conf = {(r.predicted_death_event, r.actual_death_event): r.messages
            for r in S.stream_confusion_counts(spark, t, f"{scratch}/conf", max_per_trigger=1).collect()}
    batch = {(r.predicted_death_event, r.actual_death_event): r["count"] for r in
             decoded.where(F.col("actual_death_event").isNotNull())
             .groupBy("predicted_death_event", "actual_death_event").count().collect()}
    assert conf == batch
    counts = S.stream_message_count(spark, [t], f"{scratch}/count", max_per_trigger=1).first()
    assert counts.messages == preds.select("partition", "offset").distinct().count()
    mon = S.monitor_recent_predictions(spark, t, f"{scratch}/mon", max_per_trigger=1)
    assert [r.position for r in mon.orderBy("position").collect()] == list(range(1, 51))
    assert S.received_total(spark, f"{scratch}/mon") == counts.messages


def test_scoring_from_latest_skips_existing(spark, scratch):
    d = data_dir("sf0.001")
    spec, forest = spec_of(spark, d), forest_of(spark, d)
    recs = inputs(spark, d)
    t = Transport.folder(f"{scratch}/in", "clinical_input")
    old = recs.where(F.col("offset") % 2 == 0)
    new = recs.where(F.col("offset") % 2 == 1)
    land(old.coalesce(1), t, "0000")
    S.run_scoring(spark, t, forest, spec, f"{scratch}/run", starting="latest")
    land(new.coalesce(1), t, "0001")
    out = S.run_scoring(spark, t, forest, spec, f"{scratch}/run", starting="latest")
    got = S.scored_rows(spark, out, spec)
    assert got.where(F.col("offset") % 2 == 0).count() == 0
    assert got.count() == score_records(new, spec, forest).count()


def test_publish_assigns_unique_offsets(spark, scratch):
    t = Transport.folder(f"{scratch}/topic", "x")
    df = spark.range(100).select(F.col("id").cast("string").alias("key"), F.lit("{}").alias("value"))
    assert publish(df.repartition(3), t) == 100
    assert publish(df.repartition(2), t) == 100
    landed = read_batch(spark, t)
    assert landed.select("partition", "offset").distinct().count() == 200


def test_publishing_after_landed_records_keeps_ids_unique(spark, scratch):
    df = spark.range(10).select(F.col("id").cast("string").alias("key"), F.lit("{}").alias("value"))
    t = Transport.folder(f"{scratch}/topic", "x")
    publish(df.coalesce(1), t)
    land(read_batch(spark, t).withColumn("offset", F.col("offset") + 10), t, "landed")
    publish(df.coalesce(1), t)
    assert read_batch(spark, t).select("partition", "offset").distinct().count() == 30


def test_a_copy_landed_in_a_later_run_is_not_scored_again(spark, scratch):
    d = data_dir("sf0.001")
    spec, forest, recs = spec_of(spark, d), forest_of(spark, d), inputs(spark, d)
    t = Transport.folder(f"{scratch}/in", "clinical_input")
    land(recs.where("offset % 2 = 0"), t, "0000")
    S.run_scoring(spark, t, forest, spec, f"{scratch}/run")
    land(recs.where("offset % 4 != 1"), t, "0001")  # all of the first batch again, and half of the rest
    out = S.run_scoring(spark, t, forest, spec, f"{scratch}/run")
    want = score_records(recs.where("offset % 4 != 1"), spec, forest)
    got = S.scored_rows(spark, out, spec)
    assert got.count() == want.count() == got.select("partition", "offset").distinct().count()


def test_scoring_a_broker_topic_keeps_no_state_and_shuffles_nothing(spark, scratch, small_dir):
    spec, forest = spec_of(spark, small_dir), forest_of(spark, small_dir)
    path = f"{scratch}/records"
    inputs(spark, small_dir).write.parquet(path)
    plan = score_records(spark.read.parquet(path), spec, forest, dedupe=False)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_write_prediction_stream_restart_adds_no_rows(spark, scratch):
    d = data_dir("sf0.001")
    t = _land_chunks(predictions(spark, d), f"{scratch}/preds", "clinical_predictions", 3)
    first = S.write_prediction_stream(spark, t, f"{scratch}/out", max_per_trigger=1).count()
    second = S.write_prediction_stream(spark, t, f"{scratch}/out", max_per_trigger=1).count()
    assert first == second == predictions(spark, d).select("partition", "offset").distinct().count()


def test_copies_landed_in_a_later_run_count_once_in_every_monitoring_stream(spark, scratch):
    preds = predictions(spark, data_dir("sf0.001"))
    t = Transport.folder(f"{scratch}/preds", "clinical_predictions")
    land(preds.where("offset % 2 = 0"), t, "0000")
    jobs = {"keyed": S.stream_latest_per_key, "confusion": S.stream_confusion_counts, "written": S.write_prediction_stream, "last": S.stream_last_n}
    for name, job in jobs.items():
        job(spark, t, f"{scratch}/{name}")
    S.stream_message_count(spark, [t], f"{scratch}/count")
    land(preds, t, "0001")
    decoded = decode_predictions(preds)
    got = {name: job(spark, t, f"{scratch}/{name}") for name, job in jobs.items()}
    assert got["keyed"].exceptAll(latest_per_key(decoded).select(*got["keyed"].columns)).count() == 0
    assert got["confusion"].groupBy().sum("messages").first()[0] == decoded.where("actual_death_event is not null").count()
    records = preds.select("partition", "offset").distinct().count()
    assert got["written"].count() == records == S.stream_message_count(spark, [t], f"{scratch}/count").first().messages
    assert got["last"].exceptAll(last_n(decoded, 50).select(*got["last"].columns)).count() == 0


def test_input_stream_from_latest_leaves_out_what_was_there(spark, scratch):
    recs, t = inputs(spark, data_dir("sf0.001")), Transport.folder(f"{scratch}/in", "clinical_input")
    land(recs.where("offset < 100"), t, "0000")
    assert S.read_input_stream(spark, t, f"{scratch}/out", starting="latest").count() == 0
    land(recs.where("offset >= 100"), t, "0001")
    got = S.read_input_stream(spark, t, f"{scratch}/out", starting="latest")
    assert got.count() == recs.where("offset >= 100").select("partition", "offset").distinct().count()
