"""Sets of broker records as intervals, and the state that streams keep in fixed folders."""

import random

import pytest
from pyspark.sql import functions as F

from vitalstream.operators.offsets import INTERVAL, inside, intervals_of, merged, size
from vitalstream.sources import fs
from vitalstream.streaming.state import KeyedRows, Tables, new_records, remembered

IDS = "topic string, partition int, offset long"


def runs(ids):
    """The intervals of a set of ids, one offset at a time."""
    out = []
    for topic, partition, offset in sorted(set(ids)):
        if out and out[-1][:2] == (topic, partition) and out[-1][3] == offset - 1:
            out[-1] = (*out[-1][:3], offset)
        else:
            out.append((topic, partition, offset, offset))
    return out


def some_ids(seed, count):
    pick = random.Random(seed)
    return [(pick.choice("ab"), pick.randrange(2), pick.randrange(60)) for _ in range(count)]


@pytest.mark.parametrize("width", [1, 7, 1 << 18])
def test_intervals_equal_plain_runs(spark, width):
    one, two = some_ids(1, 90), some_ids(2, 60)
    first, second = (intervals_of(spark.createDataFrame(ids, IDS), width) for ids in (one, two))
    assert sorted(map(tuple, first.collect())) == runs(one)
    assert sorted(map(tuple, merged(first.unionByName(second)).collect())) == runs(one + two)
    assert {r.topic: r.messages for r in size(first).collect()} == {t: len({i for i in one if i[0] == t}) for t in "ab"}
    found = inside(spark.createDataFrame(two, IDS), first, width).collect()
    assert sorted(map(tuple, found)) == sorted(set(one) & set(two))


def test_a_record_is_new_once_however_late_its_copy_comes(spark, scratch):
    batches, seen = [some_ids(i, 15) for i in range(6)], set()
    for n, ids in enumerate(batches):
        for _ in range(2):  # a micro-batch that is run again gives the same
            got = new_records(spark.createDataFrame(ids, IDS), n, scratch).distinct().collect()
            assert set(map(tuple, got)) == set(ids) - seen
        seen |= set(ids)
    assert sum(r.messages for r in remembered(spark, scratch).collect()) == len(seen)
    assert len(fs.list_dirs(spark, scratch)) == 2


def test_an_incomplete_table_is_written_over(spark, scratch):
    tables = Tables(spark, scratch)
    for n in range(3):
        tables.write(spark.createDataFrame([("t", 0, n, n)], INTERVAL), n)
    folder = tables._folders()[2]
    fs.delete_made(spark, f"{scratch}/{folder}/_SUCCESS")  # as if the write had been stopped
    assert tables.newest().first()["first"] == 1
    tables.write(spark.createDataFrame([("t", 0, 7, 7)], INTERVAL), 2)
    assert tables.newest().first()["first"] == 7 and tables.newest(before=2).first()["first"] == 1


def test_keyed_rows_stay_in_a_fixed_number_of_folders(spark, scratch):
    def add(rows):
        return rows.groupBy("key").agg(F.sum("n").alias("n"))

    table = KeyedRows(spark, scratch, add, every=2)
    for n in range(9):
        if n not in (3, 4):  # micro-batches without rows write nothing
            table.write(spark.createDataFrame([("all", 1), (f"k{n % 3}", 10)], "key string, n long"), n)
    assert {r.key: r.n for r in table.read().collect()} == {"all": 7, "k0": 20, "k1": 20, "k2": 30}
    assert len(fs.list_dirs(spark, f"{scratch}/changes")) <= 4 and len(fs.list_dirs(spark, f"{scratch}/whole")) <= 2
