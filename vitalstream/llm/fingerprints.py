"""Weighted document fingerprints by consistent weighted sampling.

A document is a set of words with weights.  Each of the fingerprint's samples
draws one word with a chance in proportion to its weight, from gamma
variables that depend on the word alone; two documents agree on a sample with
a probability equal to their generalised Jaccard similarity
(sum of minima / sum of maxima of the weights).
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalstream.llm.common import read_table, ship_package, stored
from vitalstream.llm.shingles import mix, word_hashes

# 65,536 equally likely values of a gamma variable of shape 2 (distribution function 1 - (1 + x) exp(-x)), and their logarithms
_GRID = np.linspace(0, 40, 400_001)
_GAMMA = np.interp((np.arange(65_536) + 0.5) / 65_536, 1 - (1 + _GRID) * np.exp(-_GRID), _GRID).astype(np.float32)
_LOG_GAMMA = np.log(_GAMMA)


def counted_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, length in characters and count of every text's distinct words, end to end, and where each text's begin."""
    parts = [t.encode() for t in texts]
    data = np.frombuffer(b" ".join(parts) + b" ", dtype=np.uint8)
    starts, ends, hashes = word_hashes(data, fold=False)
    begins = np.cumsum([0, *[len(p) + 1 for p in parts]])
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(np.searchsorted(starts, begins)))
    key = owner << np.uint64(48) | hashes >> np.uint64(16)
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.empty(0, np.int64)
    one = order[first]
    characters = np.cumsum(data & 0xC0 != 0x80)
    return (hashes[one], characters[ends[one] - 1] - characters[starts[one]] + 1, np.diff(np.append(first, len(key))),
            np.searchsorted(owner[one], np.arange(len(texts) + 1, dtype=np.uint64)))


class Fingerprinter:
    """Fingerprints of ``samples`` bytes.

    Long words say more about a document than short ones, and repeats add
    less and less: the weight of a word is length x (1 + ln count).  Words are
    runs of characters other than ASCII white space.
    """

    def __init__(self, samples: int = 128):
        self.samples = samples
        self._keys = mix(np.arange(1, samples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    def draw(self, words: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """For each word (its hash) and sample a number of which a document takes the smallest.

        Its upper 24 bits order the draws; the last 8 stand for the word and its level.
        """
        bits = (words[:, None] ^ self._keys) * np.uint64(0xBF58476D1CE4E5B9)
        bits ^= bits >> np.uint64(32)
        bits *= np.uint64(0x94D049BB133111EB)
        part = bits.view(np.uint16).reshape(*bits.shape, 4)
        r, shift = _GAMMA[part[..., 3]], part[..., 1] * np.float32(1 / 65_536)
        level = np.floor(np.log(weights).astype(np.float32)[:, None] / r + shift)
        order = (_LOG_GAMMA[part[..., 2]] - r * (level - shift + np.float32(1))).view(np.int32)
        order ^= order >> 31 & 0x7FFFFFFF  # as integers, floats now sort by value
        code = (part[..., 0] + level.astype(np.int16).view(np.uint16) * np.uint16(0x9E37)) >> np.uint16(8)
        return order & ~0xFF | code

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The fingerprint of every text; of a text without words it is empty.

        A word that several texts hold equally often is drawn once for all of them.
        """
        words, lengths, counts, bounds = counted_words(texts)
        _, one, place = np.unique(mix(words + counts.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)),
                                  return_index=True, return_inverse=True)
        weights = lengths[one] * (1 + np.log(counts[one]))
        draws = np.empty((len(one), self.samples), dtype=np.int32)
        for at in range(0, len(one), 250):  # small enough for the processor's cache
            draws[at:at + 250] = self.draw(words[one[at:at + 250]], weights[at:at + 250])
        least = lambda rows: np.min([draws.take(rows[i:i + 10_000], axis=0).min(axis=0) for i in range(0, len(rows), 10_000)], axis=0)
        return [least(place[a:b]).astype(np.uint8).tobytes() if a < b else b"" for a, b in zip(bounds, bounds[1:], strict=False)]


def likeness(a: bytes, b: bytes) -> float:
    """Estimated generalised Jaccard similarity; bytes that agree by chance are discounted.

    Texts without words are alike, and unlike all others.
    """
    if not a or not b:
        return float(a == b)
    same = np.mean(np.frombuffer(a, np.uint8) == np.frombuffer(b, np.uint8))
    return max(0.0, float(same * 256 - 1) / 255)


def half_replaced(text: str, other: str) -> str:
    """``text`` with its last half (rounded down) replaced by as many first characters of ``other``."""
    half = len(text) // 2
    return text[:len(text) - half] + other[:half]


_RESULT = ("doc_id {id}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")


def _rows(ids: pa.Array, texts: list[str], edited: list[str], prints: list[bytes], changed: list[bytes],
          next_prints: list[bytes]) -> list[pa.Array]:
    text_of = lambda p: base64.b64encode(p).decode()
    return [ids, pa.array([len(t) for t in texts], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            pa.array(map(text_of, prints), pa.string()), pa.array(map(text_of, changed), pa.string()),
            pa.array(map(likeness, prints, changed), pa.float64()), pa.array(map(likeness, prints, next_prints), pa.float64())]


def edit_sensitivity(docs: DataFrame, samples: int = 128) -> DataFrame:
    """Fingerprint every document, an edited version of it and the next document.

    Needs ``doc_id`` and ``text``; other columns are not read.  The next
    document is the one before it in rising order of id (of rows with one id,
    by a hash of the text; null ids come last), and the first after the last.
    Null text counts as empty.  The rows are dealt into ranges of ids, so
    neighbours meet in one task; only the rows at the ends of ranges, two for
    each, are matched afterwards.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = [F.col("doc_id").desc_nulls_last(), F.xxhash64("text").desc()]
    id_type = rows.schema["doc_id"].dataType.simpleString()
    names = [c.split()[0] for c in _RESULT.split(", ")]

    def inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fingerprint, ids, texts, prints, first = Fingerprinter(samples), [], [], [], None
        end = lambda kind, doc_id, text: pa.RecordBatch.from_arrays(
            [pa.array([doc_id], kind), *[pa.nulls(1, t) for t in (pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64())],
             pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([text], pa.string())], [*names, "part", "end_text"])
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                new = part.column(1).to_pylist()
                ids, texts = ids + part.column(0).to_pylist(), texts + new
                edited = list(map(half_replaced, texts, texts[1:]))
                found = fingerprint(new + edited)  # together, as an edited text shares its words
                prints, changed = prints + found[:len(new)], found[len(new):]
                if first is None:
                    yield end(part.column(0).type, ids[0], texts[0])
                    first = part.column(0).type
                if len(ids) > 1:
                    done = _rows(pa.array(ids[:-1], first), texts[:-1], edited, prints[:-1], changed, prints[1:])
                    n = len(ids) - 1
                    yield pa.RecordBatch.from_arrays([*done, pa.nulls(n, pa.int32()), pa.nulls(n, pa.string())],
                                                     [*names, "part", "end_text"])
                ids, texts, prints = ids[-1:], texts[-1:], prints[-1:]
        if first is not None:
            yield end(first, ids[0], texts[0])

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fingerprint = Fingerprinter(samples)
        for b in batches:
            texts, following = (c.to_pylist() for c in b.columns[1:])
            edited = list(map(half_replaced, texts, following))
            yield pa.RecordBatch.from_arrays(_rows(b.column(0), texts, edited, *map(fingerprint, (texts, edited, following))), names)

    result = _RESULT.format(id=id_type)
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    found = stored(dealt.mapInArrow(inside, f"{result}, part int, end_text string").withColumn(
        "at", F.when(F.col("part").isNotNull(), F.monotonically_increasing_id())), "fingerprints")
    ends = Window.orderBy("part", "at")
    after = F.coalesce(F.lead("end_text").over(ends), F.first("end_text").over(ends))
    last = found.where("part is not null").select("doc_id", "end_text", after.alias("next"), F.row_number().over(ends).alias("n"))
    return found.where("part is null").select(names).unionByName(
        last.where("n % 2 = 0").select("doc_id", "end_text", "next").mapInArrow(across, result))


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how far they tell an edited text and a different one apart."""
    return edit_sensitivity(read_table(spark, tables_dir, "documents"))
