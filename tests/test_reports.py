"""Reports on scores, outcomes and input drift against plain Python over tables with nulls and copies."""

from collections import defaultdict

import pytest

from datafolders import data_dir
from vitalstream.operators.drift import largest_distances
from vitalstream.plans import  predictions
from vitalstream.plans.common import decoded_predictions


@pytest.fixture(scope="module")
def labelled(spark):
    rows = decoded_predictions(spark, data_dir("odd")).where("has_probability and actual_death_event in (0, 1)")
    return [(r.death_probability, r.actual_death_event) for r in rows.collect()]


def test_precision_and_recall(spark, labelled):
    found = predictions.precision_recall_by_threshold(spark, data_dir("odd")).orderBy("threshold").collect()
    assert [r.threshold for r in found] == [i / 100 for i in range(101)]
    for r in found:
        tp = sum(p > r.threshold and y == 1 for p, y in labelled)
        fp = sum(p > r.threshold and y == 0 for p, y in labelled)
        fn = sum(y for _, y in labelled) - tp
        assert (r.tp, r.fp, r.fn) == (tp, fp, fn)
        assert r.precision == (tp / (tp + fp) if tp + fp else None) and r.recall == tp / (tp + fn) and r.f1 == 2 * tp / (2 * tp + fp + fn)


def test_calibration(spark, labelled):
    bands = defaultdict(list)
    for p, y in labelled:
        if 0 <= p <= 1:
            bands[sum(i / 10 <= p for i in range(1, 10))].append((p, y))
    found = {r.band: r for r in predictions.calibration_by_probability_band(spark, data_dir("odd")).collect()}
    assert found.keys() == bands.keys()
    for band, rows in bands.items():
        r, n = found[band], len(rows)
        assert (r.messages, r.deaths, r.death_rate) == (n, sum(y for _, y in rows), sum(y for _, y in rows) / n)
        assert r.mean_probability == pytest.approx(sum(p for p, _ in rows) / n)


def test_drift_without_records_is_unknown(spark):
    rows = spark.createDataFrame([(1, 2.0), (1, 3.0)], "day int, x double")
    assert [tuple(r) for r in largest_distances(rows, rows.limit(0), ["x"], "day").collect()] == [(1, "x", 2, None)]


def test_a_stopped_merge_is_repaired_by_the_next(spark, scratch):
    rows = decoded_predictions(spark, data_dir("odd"))
    predictions.upsert_days(spark, scratch, rows.where("timestamp < '2026-03-20'"))
    rows.limit(3).write.parquet(f"{scratch}/v=000001/rows")  # a version that was never finished
    predictions.upsert_days(spark, scratch, rows.where("timestamp < '2026-04-10'"))
    path = predictions.upsert_days(spark, scratch, rows)
    merged, want = spark.read.parquet(f"{path}/rows").drop("last_timestamp"), predictions.latest_prediction_by_key(spark, data_dir("odd"))
    assert merged.exceptAll(want).count() == 0 and merged.count() == want.count()
