"""Header CSV round trips, record keys and the physical plans of the hot paths."""

from __future__ import annotations

import math


from datafolders import data_dir
from vitalstream.operators.records import skip_invalid
from vitalstream.plans.common import forest_of, inputs, records, spec_of
from vitalstream.sources.csv import read_csv, write_csv
from vitalstream.streaming.scoring import score_records


def test_csv_round_trip_keeps_nulls_nan_and_fractions(spark, scratch):
    rows = [(1, 60.667, None, float("nan")), (2, None, 3, 1.5)]
    df = spark.createDataFrame(rows, "id long, age double, n int, x double")
    write_csv(df, f"{scratch}/a")
    write_csv(df, f"{scratch}/a")
    back = read_csv(spark, f"{scratch}/a", df.schema).orderBy("id").collect()
    assert len(back) == 2 and back[0].age == 60.667 and back[0].n is None and math.isnan(back[0].x)
    assert back[1].age is None
    inferred = read_csv(spark, f"{scratch}/a")
    assert [f.dataType.simpleString() for f in inferred.schema.fields] == ["int", "double", "int", "double"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_scoring_has_no_shuffle_and_pushes_the_filter(spark):
    d = data_dir("sf0.001")
    spec = spec_of(spark, d)
    scored = forest_of(spark, d).score(skip_invalid(records(spark, d), spec), spec.feature_names)
    plan = _plan(scored.select("record_id", "probability"))
    # No shuffle on a key; a small unsplittable file may only be spread round-robin.
    assert "Exchange hashpartitioning" not in plan and "rangepartitioning" not in plan
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(age)" in plan


def test_message_scoring_shuffles_once_and_narrowly(spark):
    d = data_dir("sf0.001")
    spec = spec_of(spark, d)
    plan = _plan(score_records(inputs(spark, d), spec, forest_of(spark, d)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BatchEvalPython" not in plan


def test_messages_are_parsed_once_under_filters(spark):
    from vitalstream.operators.messages import scorable_inputs
    d = data_dir("sf0.001")
    plan = scorable_inputs(inputs(spark, d), spec_of(spark, d))._jdf.queryExecution().optimizedPlan().toString()
    # One parse for the fields; the filter on validity must not copy it.
    assert plan.count("from_json") == 1
    assert "SortAggregate" not in scorable_inputs(inputs(spark, d), spec_of(spark, d)) \
        ._jdf.queryExecution().executedPlan().toString()
