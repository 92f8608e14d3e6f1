"""Removing passages that an earlier document, or an earlier place, already has.

Every byte covered by a string of ``LENGTH`` bytes that also starts earlier in
the corpus goes.  Each such string is filed under its anchor, the short piece
in it with the smallest hash, so equal strings meet wherever they stand.  The
surroundings of equal anchors are lined up and sorted column by column: each
round adds one symbol of every surrounding to the order, and updates how far
back neighbours agree, in one pass over what the round before left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from vitalstream.llm.common import read_table, ship_package, stored
from vitalstream.llm.shingles import mix

LENGTH = 100
PIECE = 20  # bytes of an anchor
KNOWN = 0  # marks surroundings that are known to stand earlier
REACH = LENGTH - PIECE  # furthest that an anchor lies behind the start of its string

_BYTE = np.random.default_rng(23).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


class _Sums:
    """Hashes of any stretch of some bytes, the same wherever the stretch stands."""

    def __init__(self, data: np.ndarray):
        power, back = (np.full(len(data) + 1, b, dtype=np.uint64) for b in (_BASE, pow(_BASE, -1, 2**64)))
        power[0] = back[0] = 1
        np.multiply.accumulate(power, out=power)
        self.back = np.multiply.accumulate(back, out=back)
        self.total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * power[:-1], dtype=np.uint64)])

    def __call__(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.back[start])


def anchored_runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of starts whose strings share an anchor: ``first start, number of starts, anchor, hash of the surroundings``.

    ``ends`` are the ends of the texts that lie end to end in ``data``.
    """
    if len(data) < LENGTH:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    sums = _Sums(data)
    low = sums(slice(0, len(data) - PIECE + 1), slice(PIECE, len(data) + 1))
    low = low >> np.uint64(32) << np.uint64(32) | np.arange(len(low), dtype=np.uint64)
    size = 1
    while size * 2 <= REACH + 1:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    low = np.minimum(low[:len(low) - (REACH + 1 - size)], low[REACH + 1 - size:])
    anchor = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.arange(len(anchor))
    whole = starts + LENGTH <= ends[np.searchsorted(ends, starts, side="right")]
    new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1])])
    first = np.flatnonzero(new)
    count = np.diff(np.concatenate([first, [len(anchor)]]))
    first, count = first[whole[first]], count[whole[first]]
    at = anchor[first]
    around = sums(first, first + count + LENGTH - 1)
    return first, count, at, mix(around + (at - first).astype(np.uint64) * np.uint64(256))


def _batches(batch: pa.RecordBatch, most: int = 1_000_000) -> Iterator[tuple[int, list[bytes]]]:
    """Slices of the texts (second column) with about ``most`` bytes."""
    texts, start, size = [], 0, 0
    for i, text in enumerate(batch.column(1).to_pylist()):
        texts.append(text or b"")
        size += len(texts[-1])
        if size >= most or i == batch.num_rows - 1:
            yield start, texts
            texts, start, size = [], i + 1, 0


def _standing(ids: pa.Array, ties: pa.Array) -> np.ndarray:
    """Numbers that order documents by id (null first) and tie; equal documents have equal ones."""
    by_id = pc.rank(ids, "ascending", null_placement="at_start", tiebreaker="dense").to_numpy().astype(np.int64)
    return by_id << 16 | ties.to_numpy()


def _stand_earlier(around: np.ndarray, stands: np.ndarray) -> np.ndarray:
    """Which surroundings also stand earlier among those given (``stands``: document, place)."""
    order = np.lexsort((stands[:, 1], stands[:, 0], around))
    head = np.concatenate([[True], around[order][1:] != around[order][:-1]])[:len(order)]
    earliest = stands[order][np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))]
    known = np.zeros(len(order), dtype=bool)
    known[order] = (earliest != stands[order]).any(axis=1)
    return known


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in _batches(batch):
            ends = np.cumsum([len(t) for t in texts])
            data = np.frombuffer(b"".join(texts), dtype=np.uint8)
            first, count, anchor, around = anchored_runs(data, ends)
            sums = _Sums(data)
            own = np.searchsorted(ends, first, side="right")
            begins = np.concatenate([[0], ends])[own]
            ids, ties = (batch.column(c).slice(at, len(texts)) for c in (0, 2))
            stands = np.column_stack([_standing(ids, ties)[own], first - begins])
            key = sums(anchor, anchor + PIECE)
            known = _stand_earlier(around, stands)
            # these need no comparison: a value of their own spreads them over all tasks
            key[known] = mix(key[known] + stands[known].astype(np.uint64) @ np.array([1 << 40, 1], dtype=np.uint64))
            around[known] = KNOWN
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(around.view(np.int64)), ids.take(pa.array(own)), ties.take(pa.array(own)),
                 pa.array(((first - begins) << 15) | ((anchor - first) << 8) | count)],
                ["anchor", "around", "doc_id", "tie", "place"])


def repeated_starts(around: np.ndarray, group: np.ndarray, rank: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """Which strings of lined-up surroundings stand earlier as well.

    ``around`` has a row of symbols for each surrounding, with the anchors in
    the same columns; ``group`` numbers the anchors, ``rank`` orders the
    surroundings by where they stand, and ``valid[i, s]`` says whether the
    string from column ``s`` belongs to surrounding ``i``.  The rows stay
    sorted by group and then by their symbols read backwards from the current
    column; ``since[i]`` is the first column from which row ``i`` agrees with
    the one before it.
    """
    n, width = around.shape
    order = np.lexsort((rank, group))
    since = np.zeros(n + 1, dtype=np.int32)
    since[0] = width
    since[1:n][group[order][1:] != group[order][:-1]] = width  # rows of different anchors never agree
    found = np.zeros(valid.shape, dtype=bool)
    last = np.iinfo(np.int64).max
    for column in range(width):
        key = group[order] * 256 + around[order, column]
        move = np.argsort(key, kind="stable")
        same = np.concatenate([[False], key[move][1:] == key[move][:-1]])
        # the furthest disagreement among all rows that stood between two rows with this symbol
        ranges = np.column_stack([np.concatenate([[0], move[:-1] + 1]), move + 1]).ravel()
        between = np.maximum.reduceat(since, ranges)[::2]
        order = order[move]
        between[~same] = column + 1
        between[np.concatenate([[True], group[order][1:] != group[order][:-1]])] = width
        since[:n] = between
        start = column - LENGTH + 1
        if start >= 0:
            heads = np.flatnonzero(between > start)
            own = np.where(valid[order, start], rank[order], last)
            earliest = np.repeat(np.minimum.reduceat(own, heads), np.diff(np.concatenate([heads, [n]])))
            found[order, start] = (own > earliest) & (own < last)
    return found


def _compare(table: pa.Table) -> pa.Table:
    """Repeated starts of the surroundings of some anchors, as runs (``doc_id, tie, start, n``)."""
    place = table["place"].to_numpy()
    start, back, count = place >> 15, place >> 8 & 127, place & 255
    around = np.zeros((len(place), REACH + LENGTH), dtype=np.uint8)
    for row, text, skip in zip(around, table["text"].to_pylist(), REACH - back, strict=True):
        row[skip:skip + len(text)] = np.frombuffer(text, dtype=np.uint8)
    columns = np.arange(REACH + 1)
    valid = (columns >= (REACH - back)[:, None]) & (columns < (REACH - back + count)[:, None])
    _, group = np.unique(table["anchor"].to_numpy(), return_inverse=True)
    # rows that repeat a document share a rank, so none of them is the earlier one
    stands = np.column_stack([_standing(table["doc_id"].combine_chunks(), table["tie"].combine_chunks()), start + back])
    _, rank = np.unique(stands, axis=0, return_inverse=True)
    found = repeated_starts(around, group, rank.ravel(), valid)
    edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    (row, begin), (_, end) = np.nonzero(edge == 1), np.nonzero(edge == -1)
    picked = table.select(["doc_id", "tie"]).take(pa.array(row))
    return picked.append_column("start", pa.array(start[row] + begin - (REACH - back[row]))).append_column("n", pa.array(end - begin))


def _ranked(runs: DataFrame) -> DataFrame:
    """Add ``first`` (nothing equal stands earlier), and for each anchor how many different surroundings it has."""
    same = Window.partitionBy("anchor", "around").orderBy(F.col("doc_id").asc_nulls_first(), "tie", "place")
    marked = runs.repartition("anchor").withColumn("first", (F.rank().over(same) == 1) & (F.col("around") != KNOWN))
    return marked.withColumn("different", F.sum(F.col("first").cast("long")).over(Window.partitionBy("anchor")))


def _starts(runs: DataFrame) -> DataFrame:
    return runs.select("doc_id", "tie", F.shiftright("place", 15).alias("start"), F.col("place").bitwiseAND(F.lit(255)).alias("n"))


def _tie(text: Column) -> Column:
    """Tells apart the texts of rows that share an id, and orders them."""
    return F.xxhash64(text).bitwiseAND(F.lit(0x7FFF)).cast("int")


def repeated_spans(docs: DataFrame, together: int = 20_000) -> DataFrame:
    """``doc_id, tie, starts``: where strings begin that also start earlier, for each document that has any.

    Up to ``together`` surroundings of one anchor are compared in one task.
    An anchor with more of them is split into its single strings, which are
    told apart by hash.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"), _tie(F.col("text")).alias("tie"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    runs = rows.mapInArrow(_runs, f"anchor long, around long, doc_id {id_type}, tie int, place long")
    ranked = stored(_ranked(runs).where("not first or different > 1"), "repeat-runs")

    open_runs = ranked.where("first").groupBy("doc_id", "tie").agg(F.collect_list(F.struct("anchor", "place", "different")).alias("runs"))
    joined = _beside(rows, open_runs, "inner")
    begin, count = F.shiftright("run.place", 15), F.col("run.place").bitwiseAND(F.lit(255))
    cut = joined.select("doc_id", "tie", "text", F.explode("runs").alias("run")).select(
        "doc_id", "tie", "run.*", F.substring(F.col("text"), (begin + 1).cast("int"), (count + LENGTH - 1).cast("int")).alias("text"))
    cut = stored(cut, "surroundings")
    few = cut.where(F.col("different") <= together)
    bundles = max(1, few.count() // together)
    compared = few.groupBy(F.pmod("anchor", F.lit(bundles))).applyInArrow(
        _compare, f"doc_id {id_type}, tie int, start long, n long")
    offset = F.explode(F.sequence(F.lit(0), F.col("place").bitwiseAND(F.lit(255)).cast("int") - 1))
    single = cut.where(F.col("different") > together).select("doc_id", "tie", "place", "text", offset.alias("o"))
    string = F.xxhash64(F.substring(F.col("text"), F.col("o") + 1, F.lit(LENGTH)))
    strings = single.select(string.alias("anchor"), F.lit(1).cast("long").alias("around"), "doc_id", "tie",
                            (F.shiftleft(F.shiftright("place", 15) + F.col("o"), 15) + 1).alias("place"))
    repeated = _starts(ranked.where("not first")).unionByName(compared).unionByName(_starts(_ranked(strings).where("not first")))
    return repeated.groupBy("doc_id", "tie").agg(F.collect_list(F.col("start") * 256 + F.col("n")).alias("starts"))


def _beside(rows: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """Join on ``doc_id`` and ``tie``, where null ids are equal too."""
    other = other.withColumnsRenamed({"doc_id": "_id", "tie": "_tie"})
    return rows.join(other, rows["doc_id"].eqNullSafe(other["_id"]) & (rows["tie"] == other["_tie"]), how).drop("_id", "_tie")


def cut_repeats(text: bytes, starts: np.ndarray) -> tuple[bytes, int, int]:
    """What is left of ``text``, and the number of bytes and of stretches that go.

    Each of ``starts`` is 256 x the first start of a run + the number of starts in it.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    change = np.zeros(len(data) + 1, dtype=np.int64)
    np.add.at(change, starts >> 8, 1)
    np.add.at(change, (starts >> 8) + (starts & 255) + LENGTH - 1, -1)
    gone = np.cumsum(change)[:-1] > 0
    return data[~gone].tobytes(), int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))


def _cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
    rows = [(t or b"", 0, 0) if s is None else cut_repeats(t, np.asarray(s)) for t, s in zip(texts, starts, strict=True)]
    return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc`` (the whole row of ``docs``), ``kept`` (bytes that stay), ``n_removed`` and ``n_spans``.

    Needs ``doc_id`` and ``text``; other columns may have any name.  Texts
    are taken as UTF-8 bytes, and a null text as empty.  Earlier means a
    smaller id (null before all others; of rows with one id, by a hash of the
    text), or further to the front in the same text.  Rows that repeat both id
    and text are one document: each gets the same result.
    """
    rows = docs.select("doc_id", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), _tie(F.col("text")).alias("tie"))
    both = _beside(rows, repeated_spans(docs), "left")
    cut = pandas_udf(_cut, "kept binary, n_removed long, n_spans long")
    return both.select("doc", cut(F.col("doc.text").cast("binary"), F.col("starts")).alias("cut")).select("doc", "cut.*")


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; documents of which nothing is left go.

    Characters that a cut leaves incomplete are dropped, and ``n_chars``, if
    there, counts what is left.
    """
    whole = pandas_udf(lambda kept: kept.map(lambda b: b.decode("utf-8", "ignore")), "string")
    left = remove_repeats(docs).where("n_removed = 0 or length(kept) > 0")
    text = F.when(F.col("n_removed") > 0, whole("kept")).otherwise(F.col("doc.text"))
    changed = left.withColumn("doc", F.col("doc").withField("text", text)).select("doc.*")
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else changed


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands earlier in the corpus, and a digest of the rest."""
    found = remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    size = F.octet_length(F.coalesce(F.col("doc.text"), F.lit(""))).cast("long")
    return found.select("doc.doc_id", size.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
