"""Removal of repeated passages against a plain search for every 100-byte string."""

import numpy as np
import pytest

from vitalstream.llm.repeats import drop_repeats, remove_repeats, repeated_spans


def expected(rows):
    seen, found = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for start in range(len(data) - 99):
            string = data[start:start + 100]
            if string in seen:
                gone[start:start + 100] = True
            seen.add(string)
        found[doc_id] = (np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()),
                         int((np.diff(gone.astype(int), prepend=0) == 1).sum()))
    return found


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(0)
    shared = ["".join(draw.choice(list("abcd é"), 130)) for _ in range(4)]
    mixed = ["".join(shared[j] if draw.random() < 0.7 else "".join(draw.choice(list("abc"), draw.integers(1, 90)))
                     for j in draw.integers(0, 4, 5)) for _ in range(40)]
    odd = [(None, "null id " * 30), (1, "ab" * 300), (2, "ab" * 75), (3, None), (4, ""), (5, "x" * 99), (6, "x" * 350),
           (7, "x" * 100), (8, "null id " * 30), (9, "long " * 30_000)]
    return odd + list(enumerate(mixed, 10))


def found(df):
    return {r["doc"]["doc_id"]: (bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in remove_repeats(df).collect()}


def test_removes_exactly_the_bytes_that_stand_earlier(spark, rows):
    assert found(spark.createDataFrame(rows, "doc_id long, text string")) == expected(rows)


def test_anchors_with_many_surroundings_give_the_same(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = lambda together: {r.doc_id: {s for run in r.starts for s in range(run >> 8, (run >> 8) + (run & 255))}
                              for r in repeated_spans(docs, together).collect()}
    assert spans(2) == spans(20_000)


def test_repeated_rows_are_one_document_and_columns_may_clash(spark):
    docs = spark.createDataFrame([(1, "a b " * 40, 5), (1, "a b " * 40, 5), (2, "a b " * 40, 6)], "doc_id long, text string, tie int")
    kept = sorted((r["doc"]["doc_id"], r["doc"]["tie"], len(r["kept"])) for r in remove_repeats(docs).collect())
    assert [k[:2] for k in kept] == [(1, 5), (1, 5), (2, 6)]
    assert kept[0][2] == kept[1][2] > 0 and kept[2][2] == 0
    assert {r.doc_id for r in drop_repeats(docs).collect()} == {1}


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
