"""The whole corpus pipeline on small tables, with null, empty and repeated rows."""

import os
import random

import pytest

import corpus_pipeline
from vitalstream.llm.bytepair import SPLIT_PATTERN, read_ranks

DOCUMENTS, LABELS = "doc_id long, text string, lang string, source string", "doc_id long, quality int"


def _text(seed, words=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklm", k=6)) for _ in range(words))


def _tables(spark, folder, documents):
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], LABELS).write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture()
def documents():
    shared = _text("shared", 30)
    return [(1, _text(1), "en", "web"), (2, _text(1), "en", "web"), (2, _text(1), "en", "web"),  # copies, one of them twice
            (3, None, None, None), (4, "", "en", "web"), (None, _text(5), None, "books"),
            (6, f"{_text(6)} x {shared}", "en", "books"), (7, f"{_text(7)} y {shared}", "en", "books")]


def test_every_stage_takes_effect(spark, scratch, documents):
    folder = _tables(spark, scratch, documents)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source"]
        kept[name] = docs.collect()
    # without labels no document is rejected
    assert len(kept["quality classifier"]) == len(documents)
    assert sorted(str(r.doc_id) for r in kept["near-duplicates"]) == ["1", "3", "4", "6", "7", "None"]
    texts = {r.doc_id: r.text for r in kept["repeated passages"]}
    assert texts[6] == f"{_text(6)} x {_text('shared', 30)}"
    assert texts[7] == f"{_text(7)} y"
    assert {r.doc_id for r in kept["mixing"]} <= set(texts)


def test_tokens_decode_to_the_text_that_was_kept(spark, scratch, documents):
    import tiktoken

    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = corpus_pipeline.run(spark, _tables(spark, scratch, documents)).collect()
    assert found and 2 not in {r.doc_id for r in found}
    assert all(library.decode(r.ids) == r.text and library.encode_ordinary(r.text) == r.ids for r in found)


def test_empty_table(spark, scratch):
    found = corpus_pipeline.run(spark, _tables(spark, scratch, []))
    assert found.columns == ["doc_id", "ids", "text"] and found.count() == 0
