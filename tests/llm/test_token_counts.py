"""Token counts against the tokenizer library itself."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from vitalstream.llm.token_counts import TokenCounter, count_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(PATH)


def library(texts):
    return [len(e.ids) for e in Tokenizer.from_file(PATH).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def made_up(count, seed):
    pick = random.Random(seed)
    parts = [*"aest'rvlmdSTREV \n\t012!?.-é漢 　😀\x00\x1c\x85", "  ", "'re", "'ll", "the", "ing", " and", "<|endoftext|>", "<|endof"]
    return ["".join(pick.choices(parts, k=pick.randrange(80))) for _ in range(count)]


def test_counts_equal_the_library(counter):
    texts = made_up(5000, 1)
    assert counter(texts).tolist() == library(texts)


def test_few_states_give_the_same_counts(counter):
    texts, words = made_up(300, 2), counter.count_words
    want, most = library(texts), words.most
    words.most = 10
    assert np.concatenate([counter(texts[i:i + 20]) for i in range(0, 300, 20)]).tolist() == want
    words.most = most


def test_table_with_nulls_long_texts_repeated_rows_and_other_columns(spark, counter):
    texts = [None, "", "a" * 30_000, "word " * 50_000, "same", "same", " "]
    rows = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    rows = rows.unionByName(rows.where("doc_id = 4"))
    found = sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in count_tokens(rows, counter, slice_size=1000).collect())
    want = sorted((i, len((t or "").encode()), n) for i, (t, n) in enumerate(zip(texts, library(texts), strict=True)))
    assert found == sorted([*want, want[4]])
    assert count_tokens(rows.limit(0), counter).count() == 0
