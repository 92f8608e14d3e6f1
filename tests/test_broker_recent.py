"""Broker health checks and recent-history views on small made-up topics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from vitalstream.operators import recent as RC

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _rec(offset, seconds, partition=0, key=b"k", value=b"{}", topic="t"):
    return (key, value, topic, partition, offset, T0 + dt.timedelta(seconds=seconds), 0)


def _decoded(spark, n, labelled_every=3):
    rows = []
    for i in range(n):
        rows.append((i % 2, i, T0 + dt.timedelta(seconds=i // 2), f"record_{i % 7}", i % 2, (i % 10) / 10.0,
                     None if i % labelled_every == 0 else (i // 2) % 2, True, True))
    return spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, key string, "
                                       "predicted_death_event int, death_probability double, "
                                       "actual_death_event int, has_prediction boolean, has_probability boolean") \
        .withColumn("id", F.col("key"))


def test_last_n_positions_and_summary(spark):
    d = _decoded(spark, 120)
    recent = RC.last_n(d, 50).orderBy("position").collect()
    assert [r.position for r in recent] == list(range(1, 51))
    assert [r.offset for r in recent] == list(range(70, 120))
    s = RC.recent_summary(d, 50).first()
    assert (s.rows, s.first_position, s.last_position, s.any_actual) == (50, 71, 120, True)
    few = RC.recent_summary(_decoded(spark, 7), 50).first()
    assert (few.rows, few.first_position, few.last_position) == (7, 1, 7)


def test_accuracy_and_series(spark):
    d = _decoded(spark, 60)
    a = RC.recent_accuracy(d, 50).first()
    recent = RC.last_n(d, 50).collect()
    lab = [r for r in recent if r.actual_death_event is not None]
    assert a.labelled == len(lab)
    assert a.correct == sum(r.actual_death_event == r.predicted_death_event for r in lab)
    series = RC.chart_series(RC.last_n(d, 50)).collect()
    for r in series:
        assert r.actual_filled == (r.actual_death_event or 0)
        assert r.above_threshold == (r.death_probability > 0.5)


def test_latest_per_key(spark):
    d = _decoded(spark, 40)
    got = {r.key: r for r in RC.latest_per_key(d).collect()}
    for k in got:
        rows = [r for r in d.collect() if r.key == k]
        last = max(rows, key=lambda r: (r.timestamp, r.partition, r.offset))
        assert got[k].messages == len(rows) and got[k].offset == last.offset
