"""Token ids against the public tokenizer library, and the shares of a mix."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalstream.llm.bytepair import SPLIT_PATTERN, Words, decode, encode, merge_word, read_ranks
from vitalstream.llm.mixing import mix_sources, source_targets


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_ids_match_the_tokenizer_library_and_decode_to_the_text(spark, ranks):
    import tiktoken

    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [None, "", " ", "it's  two\n\n words ", "naïve 北京 🙂🙂 ½", "x" * 5_000, "word " * 30_000, "<|endoftext|>", "á b\x00"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit("clash"))
    found = encode(docs, ranks).select("doc_id", "ids", decode(F.col("ids"), ranks).alias("decoded")).collect()
    assert {r.doc_id: (r.ids, bytes(r.decoded)) for r in found} == {
        i: (library.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts)}


def test_words_stay_right_when_the_store_is_full(ranks):
    few, many = Words(ranks, most=2), Words(ranks)
    words = ["qzxv", "blorptious", "qzxv", " hwaetmen", "blorptious"]
    many.learn(set(words))
    for word in words:
        few.learn({word})
        assert few[word] == many[word] and len(few) <= 2


@pytest.mark.parametrize("letters", ["a", "ab", "the ", "éa漢", "ing"])
def test_words_folded_together_match_the_tokenizer_library(ranks, letters):
    import tiktoken

    library = tiktoken.Encoding("own", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(1)
    words = {"".join(pick.choice(letters) for _ in range(n)) for n in (1, 2, 3, 5, 9, 30, 63, 64, 65, 66, 200, 3000) for _ in range(20)}
    known = Words(ranks)
    known.learn(words)
    for word in words:
        ids = library.encode_ordinary(word)
        assert np.frombuffer(known[word], np.int32).tolist() == ids == merge_word(word.encode(), ranks)


def reshared(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Targets by handing out the excess again and again."""
    names = sorted(sizes, key=lambda n: (n is None, n or ""))
    weight = {n: weights[i % 3] for i, n in enumerate(names)}
    target, left, free = {}, share * sum(sizes.values()), set(names)
    while free:
        part = left / sum(weight[n] for n in free)
        over = {n for n in free if weight[n] * part > most * sizes[n]}
        if not over:
            return target | {n: weight[n] * part for n in free}
        for n in over:
            target[n] = most * sizes[n]
            left -= target[n]
        free -= over
    return target


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 100, "c": 100, None: 40}, {"a": 5, "b": 900, "c": 60, "d": 0, "é": 31}, {"": 7}])
def test_targets_match_repeated_sharing(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(table, (3, 1, 2), 1.5, 2).collect()}
    assert found == pytest.approx(reshared(sizes))


def test_mix_repeats_whole_rows_near_the_targets(spark):
    rows = [(i, "w " * (1 + i % 7), "ab"[i % 5 == 0], i) for i in range(3000)] + [(None, None, None, -1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    taken = mix_sources(docs)
    assert taken.columns == docs.columns
    words = lambda df: {r.source: r.n for r in df.groupBy("source").agg(F.sum(F.size(F.split(F.trim("text"), " "))).alias("n")).collect()}
    had, got = words(docs), words(taken)
    want = reshared({"a": had["a"], "b": had["b"], None: 0})
    assert all(abs(got[s] - want[s]) <= 0.02 * want[s] for s in "ab")
    assert taken.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2
    assert sorted(map(str, taken.collect())) == sorted(map(str, mix_sources(docs.repartition(3)).collect()))
    assert mix_sources(docs.limit(0)).count() == 0
