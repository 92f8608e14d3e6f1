"""Phrases whose words stand together far more often than chance would have them.

Occurrences are mined as relations, one phrase length after the other.  A
relation lists, in order, the places where frequent phrases of one length
start.  It is stored, joined with itself where one occurrence starts right
after another in the same piece, and the longer phrases so found are counted
over the whole corpus.  A semi-join leaves the frequent ones for the next length.
It looks phrases up in a bitmap of fixed size, so nothing is shuffled for it; a
rare phrase let through by chance only makes longer ones that are rare too, and
the exact counts drop those.

A row of a relation is a block: half a megabyte or more of texts in one language,
with the block's phrases and, for each occurrence, the number of its phrase and a byte
that says whether it starts one word after the occurrence before it.  Only each
block's distinct phrases are shuffled for counting, so a phrase that stands
everywhere is no burden.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.llm.common import read_table, ship_package, stored
from vitalstream.session import work_dir
from vitalstream.sources.fs import delete_made

LONGEST = 5
# Capitals in lower case, one sign for all that ends a piece, and one space.
_SIGNS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz......... ")
_RELATION = "lang string, phrases array<string>, counts array<int>, numbers binary, steps binary"
#: Bits of the bitmap in which frequent phrases are looked up by a hash.
_SLOTS = 2**26


def _row(lang: str, phrases: pa.Array, counts: np.ndarray, numbers: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """One block.  Of the distance from one occurrence to the next, only 1 and "more" (2) are told apart."""
    def whole(values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

    steps = np.minimum(np.diff(places, prepend=0), 2)
    return pa.RecordBatch.from_arrays(
        [pa.array([lang]), whole(phrases), whole(pa.array(counts, pa.int32())),
         pa.array([zlib.compress(numbers.astype(np.int32), 1)]), pa.array([zlib.compress(steps.astype(np.uint8), 1)])],
        ["lang", "phrases", "counts", "numbers", "steps"])


def _words(lang: str, texts: list[bytes]) -> pa.RecordBatch:
    """The occurrences of all words in some texts; the end of a piece takes up a place."""
    found = pa.array(b" . ".join(texts).translate(_SIGNS).replace(b".", b" . ").split() + [b"."], pa.binary()).dictionary_encode()
    numbers, words = found.indices.to_numpy(), found.dictionary
    end = words.index(b".").as_py()
    places = np.flatnonzero(numbers != end)
    numbers = numbers[places]
    numbers = numbers - (numbers > end)
    words = pa.concat_arrays([words[:end], words[end + 1:]]).cast(pa.string())
    return _row(lang, words, np.bincount(numbers, minlength=len(words)), numbers, places)


def word_occurrences(texts: DataFrame, block_size: int = 500_000) -> DataFrame:
    """The relation of single words, from ``text`` and ``lang`` (null: ``und``)."""
    def blocks(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        sizes: dict[str, int] = {}
        for batch in it:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()), strict=True):
                waiting.setdefault(lang, []).append(text.as_py())
                sizes[lang] = sizes.get(lang, 0) + len(waiting[lang][-1])
                if sizes[lang] >= block_size:
                    yield _words(lang, waiting.pop(lang))
                    del sizes[lang]
        for lang, texts in waiting.items():
            yield _words(lang, texts)

    rows = texts.where("text <> ''").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return rows.mapInArrow(blocks, _RELATION)


def _slot(lang: Column | str, phrase: Column | str) -> Column:
    """Which bit, from 1 to ``_SLOTS``, stands for a phrase."""
    return (F.pmod(F.xxhash64(lang, phrase), F.lit(_SLOTS)) + 1).cast("int")


def _bitmap(frequent: DataFrame) -> np.ndarray:
    """The slots of all ``frequent`` phrases, eight to a byte."""
    slot = _slot("lang", "phrase")
    parts = frequent.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bitmap = np.zeros((_SLOTS // 2**15, 2**12), np.uint8)
    for part, bits in parts.toLocalIterator():
        bitmap[part - 1] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def _longer(relation: DataFrame, frequent: DataFrame) -> DataFrame:
    """Join each block with itself: an occurrence of a frequent phrase, and one that starts a word later."""
    bitmap = relation.sparkSession.sparkContext.broadcast(_bitmap(frequent))

    def joined(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            for lang, phrases, slots, numbers, steps in zip(*batch.columns, strict=True):
                slots = slots.values.to_numpy() - 1
                likely = np.flatnonzero(bitmap.value[slots >> 3] >> (slots & 7) & 1)
                among = np.full(len(slots), -1)
                among[likely] = np.arange(len(likely))
                numbers = among[np.frombuffer(zlib.decompress(numbers.as_py()), np.int32)]
                here = numbers >= 0
                steps = np.frombuffer(zlib.decompress(steps.as_py()), np.uint8)
                places, numbers = np.cumsum(steps, dtype=np.int64)[here], numbers[here]
                follows = np.flatnonzero(np.diff(places) == 1)
                if not len(follows):
                    continue
                pairs, longer, counts = np.unique(numbers[follows] * len(likely) + numbers[follows + 1], return_inverse=True, return_counts=True)
                first, second = np.divmod(pairs, len(likely))
                phrases = phrases.values.take(pa.array(likely))
                last = pc.replace_substring_regex(phrases, r"(?s)^.* ", "")
                yield _row(lang.as_py(), pc.binary_join_element_wise(phrases.take(pa.array(first)), last.take(pa.array(second)), " "),
                           counts, longer, places[follows])

    slots = F.transform("phrases", lambda phrase: _slot("lang", phrase))
    return relation.select("lang", "phrases", slots, "numbers", "steps").mapInArrow(joined, _RELATION)


@contextmanager
def _block_by_block(spark: SparkSession) -> Iterator[None]:
    """Hand tasks one block at a time, so that their memory does not grow with the partitions."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def frequent_phrases(texts: DataFrame, least: int = 100, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, size, a`` for all phrases of up to ``longest`` words that occur at least ``least``
    times in their language, and ``lang, n``: all its words."""
    spark = texts.sparkSession
    ship_package(spark)
    relation, found, words, before = word_occurrences(texts), [], None, None
    for size in range(1, longest + 1):
        path = f"{work_dir(spark, f'phrases-{size}')}/relation"
        with _block_by_block(spark) if size > 1 else nullcontext():
            relation.write.parquet(path)
        relation = spark.read.schema(_RELATION).parquet(path)
        if before:
            delete_made(spark, before)
        before = path
        groups = relation.select("lang", F.explode(F.arrays_zip("phrases", "counts")).alias("group")) \
            .select("lang", F.col("group.phrases").alias("phrase"), F.col("group.counts").alias("n"))
        if size == 1:
            words = stored(groups.groupBy("lang").agg(F.sum("n").alias("n")), "words")
        frequent = stored(groups.groupBy("lang", "phrase").agg(F.sum("n").alias("a")).where(F.col("a") >= least)
                          .select("lang", "phrase", F.lit(size).alias("size"), "a"), f"frequent-{size}")
        found.append(frequent)
        if size < longest:
            relation = _longer(relation, frequent)
    delete_made(spark, before)
    return reduce(DataFrame.unionByName, found), words


def _part(start, size) -> Column:
    return F.array_join(F.slice("words", start, size), " ")


def collocations(texts: DataFrame, least: int = 100, longest: int = LONGEST, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase is 2 to ``longest`` words in a row with no punctuation or line end between them.
    ``a`` counts it, ``l`` and ``r`` count its two parts where it is cut, and ``n`` all words.
    The score, 1000 a n / (l r) rounded down, says how many thousandths of the count expected
    by chance there are; the cut with the lowest score counts.  Phrases that only occur inside
    one longer phrase are left out.

    Null and empty texts hold no words, texts of unknown language count as ``und``, repeated
    rows count each, and long texts are read whole.  Other columns are not read; an
    empty table gives an empty one.
    """
    counts, words = frequent_phrases(texts, least, longest)
    split = counts.where("size > 1").withColumn("words", F.split("phrase", " "))

    inner = split.select("lang", "a", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("part")).where("part < size and part > 1") \
        .select("lang", "a", "words", "part", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("part") + 1)).alias("start")) \
        .select("lang", _part(F.col("start"), F.col("part")).alias("phrase"), F.col("a").alias("inside"))
    covered = inner.groupBy("lang", "phrase").agg(F.max("inside").alias("inside"))
    kept = split.join(covered, ["lang", "phrase"], "left").where("inside is null or inside < a")

    cuts = kept.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")) \
        .select("lang", "phrase", "a", "cut", _part(F.lit(1), F.col("cut")).alias("left"), _part(F.col("cut") + 1, F.col("size")).alias("right"))
    sides = [counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(side[0])) for side in ("left", "right")]
    # all parts of a frequent phrase are frequent
    joined = cuts.join(sides[0], ["lang", "left"]).join(sides[1], ["lang", "right"]).join(words, "lang")
    score = F.expr("(1000 * cast(a as decimal(17,0)) * cast(n as decimal(17,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    best = joined.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    scored = best.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
    rank = F.expr("row_number() over (partition by lang order by score desc, a desc, phrase)")
    return scored.withColumn("rank", rank).where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of every language in ``documents``."""
    return collocations(read_table(spark, tables_dir, "documents"))
