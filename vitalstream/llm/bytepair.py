"""Byte-level BPE encoding and decoding with a fixed vocabulary.

A text is cut into words by the vocabulary's split pattern.  Each distinct
word starts as single bytes and is folded by the ranked merges until no pair
of neighbours is in the vocabulary; repeated words reuse the result.  Decoding
concatenates the byte pieces of the ids with Spark's higher-order functions.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.llm.common import read_table, ship_package

#: How the vocabulary's texts are cut into words before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a ``.tiktoken`` file: byte piece to rank, which is also its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: merge the leftmost pair of lowest rank until none is left.

    Candidate pairs wait in a heap, so the work stays close to the word's length.
    """
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    end, before = list(range(1, size + 1)) + [0], list(range(-1, size))  # a piece is known by its start; a merged one ends at 0
    heap = [(ranks[pair], i, i + 2) for i in range(size - 1) if (pair := word[i:i + 2]) in ranks]
    heapq.heapify(heap)
    while heap:
        _, start, stop = heapq.heappop(heap)
        middle = end[start]
        if not middle or end[middle] != stop:
            continue  # one of the two has been merged since
        end[start], end[middle] = stop, 0
        if stop < size:
            before[stop] = start
        for left, right in ((start, end[stop]), (before[start], stop)):
            if left >= 0 and right and (piece := word[left:right]) in ranks:
                heapq.heappush(heap, (ranks[piece], left, right))
    return [ranks[word[i:end[i]]] for i in range(size) if end[i]]


class Merger:
    """Folds many short words at once, each by the same steps as ``merge_word``."""

    def __init__(self, ranks: dict[bytes, int]):
        self.none = max(ranks.values()) + 1  # no piece, or a pair that is not in the vocabulary
        pairs = sorted((ranks[p[:i]] * (self.none + 1) + ranks[p[i:]], rank) for p, rank in ranks.items()
                       for i in range(1, len(p)) if p[:i] in ranks and p[i:] in ranks)
        self._pairs, self._merged = np.array([*pairs, (2**62, self.none)], dtype=np.int64).T.copy()
        self._single = np.array([ranks[bytes([b])] for b in range(256)] + [self.none])
        self._of_bytes = self.pair(self._single[:, None], self._single)

    def pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each two neighbours merge into."""
        wanted = left * (self.none + 1) + right
        at = np.searchsorted(self._pairs, wanted)
        return np.where(self._pairs[at] == wanted, self._merged[at], self.none)

    def __call__(self, words: list[bytes]) -> list[bytes]:
        """The ids of every word, as 32-bit integers; fastest for words of similar length."""
        sizes = np.array([len(w) for w in words])
        inside = np.arange(sizes.max() + 1) < sizes[:, None]
        symbols = np.full(inside.shape, 256)
        symbols[inside] = np.frombuffer(b"".join(words), np.uint8)
        ids, merged = self._single[symbols], np.full(inside.shape, self.none)
        merged[:, :-1] = self._of_bytes[symbols[:, :-1], symbols[:, 1:]]
        done, row, column = np.full(inside.shape, self.none), np.arange(len(words)), np.arange(inside.shape[1] - 1)
        while len(row):
            best = merged.argmin(axis=1)
            lowest = merged[np.arange(len(row)), best]
            more = lowest < self.none
            done[row[~more]] = ids[~more]
            row, best, lowest, ids, merged = row[more], best[more], lowest[more], ids[more], merged[more]
            every, later = np.arange(len(row)), column > best[:, None]
            ids[:, :-1] = np.where(later, ids[:, 1:], ids[:, :-1])
            merged[:, :-1] = np.where(later, merged[:, 1:], merged[:, :-1])
            ids[every, best] = lowest
            merged[every, best] = self.pair(lowest, ids[every, best + 1])
            inner = np.flatnonzero(best)
            merged[inner, best[inner] - 1] = self.pair(ids[inner, best[inner] - 1], lowest[inner])
        left = done < self.none
        flat, ends = done[left].astype(np.int32).tobytes(), (np.cumsum(left.sum(axis=1)) * 4).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends, strict=False)]


class Words(dict):
    """Ids (32-bit integers, as bytes) by word; keeps about ``most`` words at a time."""

    def __init__(self, ranks: dict[bytes, int], most: int = 200_000):
        super().__init__()
        self.ranks, self.most, self._merge = ranks, most, Merger(ranks)

    def learn(self, words: set[str]) -> None:
        """Make sure that all of ``words`` are there."""
        new = words.difference(self)
        if len(self) + len(new) > self.most:
            self.clear()
            new = words
        several = []
        for word in new:
            piece = word.encode()
            if piece in self.ranks or len(piece) > 64:
                self[word] = np.array(merge_word(piece, self.ranks), dtype=np.int32).tobytes()
            else:
                several.append((len(piece), word, piece))
        several.sort()
        for at in range(0, len(several), 2000):
            _, part, pieces = zip(*several[at:at + 2000], strict=True)
            self.update(zip(part, self._merge(pieces), strict=True))


def _parts(texts: pa.Array, most: int = 400_000) -> Iterator[tuple[int, list[str]]]:
    """Slices of some texts with about ``most`` characters, and where each starts."""
    part, start, size = [], 0, 0
    for i, text in enumerate(texts):
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size >= most or i == len(texts) - 1:
            yield start, part
            part, start, size = [], i + 1, 0


def encode(texts: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every text: ``doc_id, ids`` from ``doc_id, text``.

    Null text and empty text have no ids.  Other columns are not read.
    Every single byte must be in ``ranks``.
    """
    spark = texts.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(ranks)

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        find, words = regex.compile(pattern).findall, Words(shared.value)
        for batch in it:
            for at, part in _parts(batch.column(1)):
                found = [find(t) for t in part]
                words.learn(set().union(*found))
                ids = [b"".join(map(words.__getitem__, f)) for f in found]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(part)), lists], ["doc_id", "ids"])

    rows = texts.select("doc_id", "text")
    return rows.mapInArrow(batches, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that ``ids`` stand for, as binary."""
    by_id = {i: piece.hex() for piece, i in ranks.items()}
    pieces = F.split(F.lit(",".join(by_id.get(i, "") for i in range(max(by_id) + 1))), ",")
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(pieces, i)), ""))


def token_roundtrip(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document and decode it again; digests show that nothing was lost.

    ``vocabulary`` is a ``.tiktoken`` file; by default the multilingual one
    in the folder that TOKENIZER_DIR names.
    """
    ranks = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = encode(read_table(spark, tables_dir, "documents"), ranks)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))
