"""Top-k search against scoring everything, and fingerprints against exact similarity."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from vitalstream.llm.fingerprints import Fingerprinter, counted_words, edit_sensitivity, half_replaced, likeness
from vitalstream.llm.topk import nearest, whole_vectors


@pytest.mark.parametrize("block", [16_384, 50])
def test_top_k_matches_scoring_all(spark, block):
    draw = np.random.default_rng(1)
    rows = [(int(i), [float(x) for x in v]) for i, v in zip(draw.permutation(400), draw.normal(size=(400, 12)).round(1), strict=True)]
    rows += [(1000 + i, [2.0] * 12) for i in range(30)]  # ties
    odd = [(2000, None), (2001, [1.0, None]), (2002, [float("nan")] * 12), (2003, [float("inf")] * 12), (None, [9.0] * 12), (2004, [1.0, 2.0])]
    vectors = whole_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    found = nearest(vectors, vectors.where("vec_id % 10 = 0"), 5, block).collect()
    matrix = {i: np.floor(np.float32(v).astype(float) * 256).astype(int) for i, v in rows}
    expected = set()
    for query in (i for i in matrix if i % 10 == 0):
        best = sorted((-int(matrix[query] @ v), i) for i, v in matrix.items() if i != query)[:5]
        expected |= {(query, n, i, -s) for n, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_search_over_nothing(spark):
    empty = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert nearest(empty, empty).count() == 0


def test_samples_agree_as_often_as_the_weights_overlap():
    draw = np.random.default_rng(2)
    texts = [" ".join(draw.choice([f"w{i}" * (1 + i % 4) for i in range(60)], 80)) for _ in range(60)]
    weights = [{word: len(word) * (1 + math.log(n)) for word, n in Counter(t.split()).items()} for t in texts]
    prints = Fingerprinter(1024)(texts)
    for i in range(0, 60, 2):
        a, b = weights[i], weights[i + 1]
        low, high = (sum(f(a.get(w, 0), b.get(w, 0)) for w in a | b) for f in (min, max))
        assert likeness(prints[i], prints[i + 1]) == pytest.approx(low / high, abs=0.08)
    assert [p for t in texts for p in Fingerprinter(1024)([t])] == prints


def test_distinct_words_of_odd_texts():
    texts = ["", "Éa b b  Éa\tÉa", " \n", "w " * 30_000, "x" * 600_000 + " y", "B b"]
    words, lengths, counts, bounds = counted_words(texts)
    for text, a, b in zip(texts, bounds, bounds[1:], strict=False):
        assert sorted(zip(lengths[a:b], counts[a:b], strict=True)) == sorted((len(w), n) for w, n in Counter(text.split()).items())
    assert len(set(words.tolist())) == 6  # b stands in two texts


def test_neighbours_in_falling_order_of_id(spark):
    texts = {5: "five words in this text", 4: None, 9: "", 7: "éa b c d e f" * 4000, 1: "five words in this text", None: "no id"}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, part int")
    found = {r.doc_id: r for r in edit_sensitivity(docs).collect()}
    order = [9, 7, 5, 4, 1, None]
    for doc_id, after in zip(order, order[1:] + order[:1], strict=True):
        edited = half_replaced(texts[doc_id] or "", texts[after] or "")
        assert found[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[doc_id].n_chars == len(texts[doc_id] or "")
    assert found[5].fingerprint == found[1].fingerprint and found[5].near_next == 0
    assert edit_sensitivity(docs.limit(0)).count() == 0
    only = edit_sensitivity(docs.where("doc_id = 5")).collect()
    assert len(only) == 1 and only[0].near_next == 1


@pytest.mark.parametrize("scale", [1, 2**24])  # the larger scores pass 2^53, and none passes 2^63
def test_early_and_late_searches_give_the_same_rows(scale):
    from vitalstream.llm.topk import SortedLists
    draw = np.random.default_rng(3)
    vectors = draw.integers(-5, 6, (3000, 6)) * scale
    vectors[:40] *= 50  # a few long vectors answer most queries early
    queries, ids, own = draw.integers(-9, 10, (40, 6)) * scale, draw.permutation(3000), np.arange(40)
    lists = SortedLists(vectors)
    depths = lists.depths(queries, 5, ids, own)
    assert depths.min() < 300
    for query, mine, (rows, scores) in zip(queries, own, lists.top_of_all(queries, 5, ids, own), strict=True):
        best = sorted((-int(v.astype(object) @ query.astype(object)), int(i)) for v, i in zip(vectors, ids, strict=True) if i != mine)[:5]
        assert [(-int(s), int(ids[r])) for r, s in zip(rows, scores, strict=True)] == best
        again, same = lists.top(query, 5, ids, mine)
        assert again.tolist() == rows.tolist() and same.tolist() == scores.tolist()
