"""Death alerts against a plain loop, over any cut into micro-batches.  The messages are made up for the test."""

import json
import random

import pytest

from vitalstream.operators.alerts import alerts, last_predictions
from vitalstream.plans import streams as S
from vitalstream.sources.transport import BROKER_SCHEMA, Transport, land

DECODED = "topic string, partition int, offset long, key string, predicted_death_event int, death_probability double"


def messages(seed, count):
    pick = random.Random(seed)
    return [("t", p, offset, pick.choice(["hot", "hot", "a", "b"]), pick.randrange(2), offset / 1000) for offset in range(count) for p in range(2)]


def turned(rows):
    last, found = {}, []
    for _, partition, offset, key, predicted, probability in sorted(rows, key=lambda r: r[2]):
        if predicted and not last.get((partition, key)):
            found.append((partition, offset, key, probability))
        last[partition, key] = predicted
    return sorted(found)


@pytest.mark.parametrize("width", [1, 5, 1000])
def test_alerts_equal_a_plain_loop(spark, width):
    rows = messages(1, 40)
    early, late = (spark.createDataFrame([r for r in rows if (r[2] < 17) == first], DECODED) for first in (True, False))
    got = alerts(early, None, width).collect() + alerts(late, last_predictions(early), width).collect()
    assert sorted(map(tuple, got)) == turned(rows)


def test_stream_gives_the_same_alerts_after_restarts_and_copies(spark, scratch):
    rows, topic = messages(2, 30), Transport.folder(f"{scratch}/in", "t")
    from datetime import datetime
    table = spark.createDataFrame([(bytearray(k.encode()), bytearray(json.dumps({"predicted_death_event": y, "death_probability": p}).encode()), t, part, o,
                                    datetime(2026, 1, 1), 0) for t, part, o, k, y, p in rows], BROKER_SCHEMA)
    land(table.where("offset < 10"), topic, "0")
    S.stream_death_alerts(spark, topic, f"{scratch}/out")
    land(table.where("offset between 5 and 19"), topic, "1")  # the first five are copies
    S.stream_death_alerts(spark, topic, f"{scratch}/out")
    land(table.where("offset >= 20 or offset < 3"), topic, "2")
    found = S.stream_death_alerts(spark, topic, f"{scratch}/out").collect()
    assert sorted(map(tuple, found)) == turned(rows)
