"""Values that only look like JSON objects, whole numbers beyond 32 bits, and merges of late messages."""

import datetime as dt

from pyspark.sql import functions as F

from vitalstream.functions import json_fields as J
from vitalstream.operators.messages import typed, with_field_states
from vitalstream.plans.predictions import upsert_days
from vitalstream.spec import Field

# Invented message values, most of them broken on purpose.
VALUES = {
    b'{"age": 1}': None, b' {"age":1}\n': None, b"{}": None,
    b"{'age': 1}": "not_json", b'{"age":1}}': "not_json", b'{"age":1}{"age":2}': "not_json", b'{"age":1},{"age":2}': "not_json",
    b'{"age":1} junk}': "not_json", b'{"age":"\xff"}': "not_json", b'{"age":': "not_json", b"42 junk": "not_json", b"1,2": "not_json",
    b"42": "not_object", b'"x"': "not_object", b"[1]": "not_object", b"null": "not_object", b"": "empty_value", None: "null_value",
}


def test_only_whole_objects_are_decoded(spark):
    rows = spark.createDataFrame([(None if v is None else bytearray(v),) for v in VALUES], "value binary")
    text = F.col("value").cast("string")
    both = J.with_parsed_object(rows, text, ["age"]).select(
        "value", J.value_reason(F.col("value"), text, F.col("doc")).alias("reason"), J.parse_object(text, ["age"]).isNotNull().alias("ok"))
    found = {None if r.value is None else bytes(r.value): (r.reason, r.ok) for r in both.collect()}
    assert found == {v: (reason, reason is None) for v, reason in VALUES.items()}


def test_long_whole_numbers_keep_every_digit(spark):
    field = Field(name="n", position=0, feature_index=0, data_type="bigint", role="feature", output_field="n")
    rows = spark.createDataFrame([('{"n": 9007199254740993}',), ('{"n": 3000000000}',), ('{"n": 1.5}',), ('{"n": 1e30}',)], "value string")
    parsed = J.with_parsed_object(rows, F.col("value"), ["n"])
    found = with_field_states(parsed, [field]).select("kind__n", typed(field)).collect()
    assert [tuple(r) for r in found] == [("valid", 9007199254740993), ("valid", 3000000000), ("fractional", None), ("other", None)]


def test_late_messages_are_merged_once(spark, scratch):
    at = lambda h: dt.datetime(2026, 3, 2, h)
    row = lambda key, offset, hour: (key, 0, offset, at(hour), 1, 0.5, 1, "2026-03-02")
    schema = ("key string, partition int, offset long, timestamp timestamp, predicted_death_event int, "
              "death_probability double, actual_death_event int, day string")
    table = f"{scratch}/table"
    first = spark.createDataFrame([row("a", 1, 1)], schema)
    later = spark.createDataFrame([row("a", 1, 1), row("a", 2, 5), row("b", 3, 2)], schema)
    for batch in (first, first, later, later):
        path = upsert_days(spark, table, batch)
    rows = spark.read.parquet(f"{path}/rows").select("key", "messages", "offset").collect()
    assert sorted(map(tuple, rows)) == [("a", 2, 2), ("b", 1, 3)]
