"""From raw documents to training tokens, one stage after the other.

Every stage takes ``(spark, docs, tables_dir)`` and works on all rows that the
stage before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.llm.bytepair import decode, encode, read_ranks
from vitalstream.llm.common import read_table, stored
from vitalstream.llm.mixing import mix_sources
from vitalstream.llm.near_duplicates import drop_near_duplicates
from vitalstream.llm.quality import keep_good
from vitalstream.llm.repeats import drop_repeats


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that a classifier, fitted on the labelled ones, rejects."""
    return keep_good(docs, read_table(spark, tables_dir, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out passages that stand earlier in the corpus."""
    return drop_repeats(docs)


def repeat_to_target_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source gets its share of words."""
    return mix_sources(docs)


def encode_as_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id, ids, text``: token ids, and the text decoded from them."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return encode(docs, ranks).select("doc_id", "ids", decode(F.col("ids"), ranks).cast("string").alias("text"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("mixing", repeat_to_target_weights),
    ("encoding", encode_as_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
