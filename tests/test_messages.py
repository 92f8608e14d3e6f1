"""Decoding message values: usable objects, field states, typing and defaults."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vitalstream.functions import json_fields as J
from vitalstream.operators.messages import (
    decode_inputs, decode_predictions, encode_prediction, parse_values, quarantine, scorable_inputs,
    with_field_states,
)
from vitalstream.sources.transport import BROKER_SCHEMA
from vitalstream.spec import Field, RecordSpec

TS = dt.datetime(2026, 3, 2, 12, 0, 0)
SPEC = RecordSpec.clinical()


def _full(**over):
    vals = {"age": 61.0, "anaemia": 0, "creatinine_phosphokinase": 240, "diabetes": 1, "ejection_fraction": 35,
            "high_blood_pressure": 0, "platelets": 250000.0, "serum_creatinine": 1.2, "serum_sodium": 137,
            "sex": 1, "smoking": 0, "time": 90, "DEATH_EVENT": 0}
    vals.update(over)
    parts = []
    for k, v in vals.items():
        if v is ...:
            continue
        parts.append(f'"{k}": {v if not isinstance(v, str) else v}')
    return "{" + ", ".join(parts) + "}"


def _records(spark, values, keys=None, topic="t"):
    rows = []
    for i, v in enumerate(values):
        key = None if keys is None else keys[i]
        rows.append((None if key is None else key.encode(), None if v is None else v.encode(), topic, 0, i, TS, 0))
    return spark.createDataFrame(rows, BROKER_SCHEMA)


def test_reasons_for_unusable_values(spark):
    # Made-up message values for the test, one per kind of breakage.
    values = [None, "", '{"age": 1', "[1, 2]", "42", "null", '  {"age": 2}\n', '{"age": 1} trailing', "{}"]
    df = parse_values(_records(spark, values), ["age"]).orderBy("offset").select("reason").collect()
    assert [r.reason for r in df] == ["null_value", "empty_value", "not_json", "not_object", "not_object",
                                      "not_object", None, "not_json", None]


def test_field_states(spark):
    # Made-up values covering each state of an int field and a double field.
    cases = ['{"i": 1, "d": 1.5}', '{"i": 1.0, "d": 2}', '{"i": 37.5, "d": NaN}', '{"i": "75", "d": "1.5"}',
             '{"i": null, "d": null}', '{"d": true}', '{"i": [1], "d": {"x": 1}}', '{"I": 1, "D": 1.0}',
             '{"i": 1e400, "d": -Infinity}', '{"i": 3000000000, "d": 1.0E7}']
    fields = [Field("i", 0, 0, "int", "feature", "i"), Field("d", 1, 1, "double", "feature", "d")]
    parsed = parse_values(_records(spark, cases), ["i", "d"])
    rows = with_field_states(parsed, fields).orderBy("offset").collect()
    kinds = [(r["kind__i"], r["kind__d"]) for r in rows]
    assert kinds == [
        ("valid", "valid"), ("valid", "valid"), ("fractional", "nan"), ("other", "other"), ("null", "null"),
        ("missing", "other"), ("other", "other"), ("missing", "missing"), ("fractional", "valid"),
        ("other", "valid"),
    ]
    assert rows[1]["num__i"] == 1.0 and rows[9]["num__d"] == 1.0e7


def test_integers_written_as_floats_are_valid(spark):
    floats = _full(anaemia="0.0", creatinine_phosphokinase="240.0", ejection_fraction="35.0")
    ints = _full()
    out = decode_inputs(_records(spark, [floats, ints]), SPEC).orderBy("offset").collect()
    assert out[0]["valid"] and out[1]["valid"]
    for f in SPEC.ordered:
        assert out[0][f.name] == out[1][f.name]


def test_fractional_age_kept_exactly(spark):
    out = decode_inputs(_records(spark, [_full(age="60.667")]), SPEC).first()
    assert out["age"] == 60.667 and out["valid"]


def test_invalid_feature_drops_row_but_missing_label_does_not(spark):
    values = [_full(age="NaN"), _full(sex="1.5"), _full(smoking='"0"'), _full(DEATH_EVENT=...), _full(time=...),
              _full(extra='"unknown field"')]
    rows = scorable_inputs(_records(spark, values, keys=[f"k{i}" for i in range(6)]), SPEC) \
        .orderBy("offset").collect()
    assert [r.offset for r in rows] == [3, 4, 5]
    assert rows[0]["actual_death_event"] is None and rows[1]["time"] is None


def test_landed_copies_count_once(spark):
    v = _full()
    rows = [(b"k", v.encode(), "t", 0, 7, TS, 0)] * 3 + [(b"k", v.encode(), "t", 0, 8, TS, 0)]
    df = spark.createDataFrame(rows, BROKER_SCHEMA)
    assert scorable_inputs(df, SPEC).count() == 2


def test_quarantine_keeps_only_unusable(spark):
    values = [None, "", "oops", _full(), "[]"]
    q = quarantine(_records(spark, values, keys=["a", None, "c", "d", "e"])).orderBy("offset").collect()
    assert [(r.offset, r.key, r.reason) for r in q] == [
        (0, "a", "null_value"), (1, None, "empty_value"), (2, "c", "not_json"), (4, "e", "not_object")]


def test_prediction_defaults(spark):
    values = ['{"id": "record_1", "predicted_death_event": 1, "death_probability": 0.7, "actual_death_event": 1}',
              '{"death_probability": 0.2}', '{}', '{"predicted_death_event": 1', None]
    out = decode_predictions(_records(spark, values)).orderBy("offset").collect()
    assert len(out) == 3
    assert (out[0].id, out[0].predicted_death_event, out[0].death_probability, out[0].actual_death_event) == \
        ("record_1", 1, 0.7, 1)
    assert (out[1].id, out[1].predicted_death_event, out[1].death_probability, out[1].has_probability) == \
        ("N/A", 0, 0.2, True)
    assert (out[2].death_probability, out[2].has_probability, out[2].actual_death_event) == (0.0, False, None)


def test_encoded_message_omits_nulls_and_keeps_order(spark):
    row = {f.name: None for f in SPEC.ordered if f.role != "label"}
    row.update(age=60.667, anaemia=1, time=None)
    df = spark.createDataFrame(
        [(None, 0.25, 0, None, *[row[f.name] for f in SPEC.ordered if f.role != "label"])],
        "key string, death_probability double, predicted_death_event int, actual_death_event int, "
        + ", ".join(f"{f.name} {f.spark_type.simpleString()}" for f in SPEC.ordered if f.role != "label"))
    text = df.select(encode_prediction(SPEC).alias("v")).first().v
    assert text == '{"age":60.667,"anaemia":1,"predicted_death_event":0,"death_probability":0.25}'


def test_parse_object_is_case_sensitive(spark):
    df = spark.createDataFrame([('{"Age": 1, "age": 2}',)], "v string")
    v = df.select(F.try_variant_get(J.field(J.parse_object(F.col("v"), ["age"]), "age"), "$", "int")
                  .alias("x")).first().x
    assert v == 2
