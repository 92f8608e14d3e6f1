"""Groups of near-identical documents by word shingles.

Each document's shingle set gets a signature of 16-bit minimum hashes, cut
into chunks.  Signatures that differ in few places must, by the pigeonhole
principle, have a chunk with at most one difference; leaving out each place of
a chunk in turn gives keys of which such signatures share one.  Of the sets that
share a key, those with close signatures are candidates.  Candidates, directly or
through others, form families, and within a family all pairs are compared on
their full sets, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.llm.common import perhaps_in, read_table, ship_package, stored
from vitalstream.llm.components import connected_components
from vitalstream.llm.shingles import mix, shingle_sets

#: Chunks of a signature and minimum hashes in each.  With one error allowed in
#: a chunk, all signatures that differ in at most 19 of 50 places share a key.
CHUNKS, PLACES = 10, 5
#: Most places in which the signatures of candidates differ.  Of pairs at the least
#: similarity, about 3 in a million differ in more.
APART = 27
#: Least similarity (common shingles to all shingles) of linked texts, in percent.
SIMILAR = 75

_RANDOM = np.random.default_rng(5)
_FLIP = _RANDOM.integers(0, 2**63, CHUNKS * PLACES, dtype=np.uint64)
_TIMES = _RANDOM.integers(0, 2**62, CHUNKS * PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(flat: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of 16-bit minimum hashes for every non-empty set; ``starts`` says where each begins in ``flat``."""
    least = [np.minimum.reduceat((flat ^ f) * t, starts) >> np.uint64(48) for f, t in zip(_FLIP, _TIMES, strict=True)]
    return np.stack(least, axis=1).astype(np.uint16)


def signature_keys(signature: np.ndarray) -> np.ndarray:
    """The chunk keys of every signature: all places of a chunk but one, each place left out in turn."""
    places = mix(signature.astype(np.uint64)).reshape(-1, CHUNKS, PLACES) * np.arange(1, 2 * PLACES, 2, dtype=np.uint64)
    without = places.sum(axis=2, dtype=np.uint64)[:, :, None] - places
    label = np.arange(CHUNKS * PLACES, dtype=np.uint64).reshape(1, CHUNKS, PLACES)
    return mix(without + mix(label + np.uint64(1))).reshape(-1, CHUNKS * PLACES)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, row_id, n_shingles, set_id, signature`` from ``doc_id, row_id, text``; equal sets have equal ids."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            flat, bounds = shingle_sets(part.column(2))
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            set_id, signature = np.zeros(len(sizes), np.uint64), [None] * len(sizes)
            if len(full):
                set_id[full] = mix(np.add.reduceat(mix(flat), bounds[full]) + sizes[full].astype(np.uint64))
                for i, own in zip(full, signatures(flat, bounds[full]), strict=True):
                    signature[i] = own.tobytes()
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(sizes), pa.array(set_id.view(np.int64)), pa.array(signature, pa.binary())],
                ["doc_id", "row_id", "n_shingles", "set_id", "signature"])


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``set_id, outline, keys`` from ``set_id, signature``; the outline has one byte of each place."""
    for batch in batches:
        signature = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, CHUNKS * PLACES)
        keys = pa.array(signature_keys(signature).view(np.int64).ravel())
        outlines = [own.tobytes() for own in signature.astype(np.uint8)]
        each = pa.array(np.arange(len(signature) + 1, dtype=np.int32) * (CHUNKS * PLACES))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(outlines, pa.binary()), pa.ListArray.from_arrays(each, keys)],
                                         ["set_id", "outline", "keys"])


def close_outlines(outlines: np.ndarray) -> np.ndarray:
    """For every row the first row that it leads to over steps of at most ``APART`` different places.

    Only rows that nothing has led to yet are compared, so a dense group costs
    little more than one look at each of its rows.
    """
    label, left = np.arange(len(outlines)), np.arange(len(outlines))
    while len(left) > 1:
        first, left = left[0], left[1:]
        ahead = [first]
        while ahead and len(left):
            close = np.count_nonzero(outlines[left] != outlines[ahead.pop()], axis=1) <= APART
            label[left[close]] = first
            ahead.extend(left[close])
            left = left[~close]
    return label


def _close(group: pa.Table) -> pa.Table:
    """``a, b``: links between sets that share a key and have close outlines, enough to join all such sets."""
    group = group.sort_by([("key", "ascending"), ("i", "ascending"), ("j", "ascending")])
    ids = group["set_id"].to_numpy()
    outlines = np.frombuffer(b"".join(group["outline"].to_pylist()), np.uint8).reshape(len(ids), -1)
    place = np.stack([group[c].to_numpy() for c in ("key", "i", "j")])
    edges = np.concatenate([[0], np.flatnonzero((place[:, 1:] != place[:, :-1]).any(axis=0)) + 1, [len(ids)]])
    label = np.concatenate([close_outlines(outlines[a:b]) + a for a, b in zip(edges, edges[1:], strict=False)])
    linked = label != np.arange(len(label))
    return pa.table({"a": ids[label[linked]], "b": ids[linked]}).group_by(["a", "b"]).aggregate([])


def similar_sets(sets: list[np.ndarray]) -> np.ndarray:
    """For every set the smallest position it is linked to, directly or through others, in this list.

    Counts common members by going through the sets that hold each member,
    so sets with nothing in common cost nothing.
    """
    sizes = np.array([len(s) for s in sets])
    _, code = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    holders, first = owner[np.argsort(code, kind="stable")], np.concatenate([[0], np.cumsum(np.bincount(code))])
    label, ends = np.arange(len(sets)), np.cumsum(sizes)
    for i, (end, size) in enumerate(zip(ends, sizes, strict=True)):
        own = code[end - size:end]
        counts = first[own + 1] - first[own]
        at = np.repeat(first[own] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
        common = np.bincount(holders[at], minlength=len(sets))
        linked = np.flatnonzero(100 * common >= SIMILAR * (size + sizes - common))
        groups = np.unique(label[linked])
        if len(groups) > 1:
            label[np.isin(label, groups)] = groups[0]
    return label


def _compare(group: pa.Table) -> pa.Table:
    """``a, b``: every set that is linked to an earlier one of this group, and the first that it leads to."""
    ids = group["set_id"].to_numpy()
    flat, bounds = shingle_sets(group["text"].combine_chunks())
    label = similar_sets([flat[a:b] for a, b in zip(bounds, bounds[1:], strict=False)])
    return pa.table({"a": ids, "b": ids[label]}).filter(pa.array(label != np.arange(len(label))))


def _pairs_of_blocks(own: Column, blocks: Column) -> Column:
    """The pairs ``i, j`` of blocks in which a row of block ``own`` meets the rows of every block."""
    return F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(
        F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))


def _families(sets: DataFrame, crowd: int) -> DataFrame:
    """``set_id, family, n_shingles, row_id`` for every set with a key and a close outline in common with another."""
    keyed = sets.select("set_id", "signature").mapInArrow(_keyed, "set_id long, outline binary, keys array<long>").select(
        "set_id", "outline", F.explode("keys").alias("key"))
    shared = stored(keyed.groupBy("key").agg(F.count("*").alias("holders")).where("holders > 1"), "keys")
    blocks = F.ceil(F.col("holders") / crowd).cast("int")
    held = perhaps_in(keyed, F.col("key"), shared, F.col("key")).join(shared, "key").select(
        "key", "set_id", "outline", F.explode(_pairs_of_blocks(F.pmod(F.xxhash64("set_id"), blocks).cast("int"), blocks)).alias("pair"))
    # many keys with few holders travel together
    bundles = max(1, (shared.agg(F.sum("holders")).first()[0] or 0) // crowd)
    links = held.select("key", "set_id", "outline", "pair.i", "pair.j").groupBy(
        F.pmod(F.xxhash64("key", "i", "j"), F.lit(bundles))).applyInArrow(_close, "a long, b long")
    return sets.join(connected_components(links), F.col("set_id") == F.col("node")).select(
        "set_id", F.col("component").alias("family"), "n_shingles", "row_id")


def _linked_sets(rows: DataFrame, member: DataFrame, block: int) -> DataFrame:
    """``a, b``: links that join every group of similar sets."""
    totals = member.groupBy("family").agg(F.sum("n_shingles").alias("total"))
    small = max(1, (totals.where(F.col("total") <= block).agg(F.sum("total")).first()[0] or 0) // block)
    # families that fit one block travel together; others are cut, and every block meets every other
    plan = totals.withColumn("blocks", F.ceil(F.col("total") / block).cast("int"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    places = F.when(F.col("blocks") == 1, F.array(F.struct(F.pmod(F.xxhash64("family"), F.lit(small)).alias("group"),
                                                           F.lit(-1).alias("i"), F.lit(-1).alias("j")))).otherwise(
        F.transform(_pairs_of_blocks(own, F.col("blocks")), lambda pair: F.struct(
            F.col("family").alias("group"), pair["i"].alias("i"), pair["j"].alias("j"))))
    wanted = member.join(plan, "family").select("row_id", "set_id", places.alias("places"))
    # most texts belong to no family and stay where they are; of rows that are equal in id and text, one is enough
    texts = perhaps_in(rows, F.col("row_id"), member, F.col("row_id")).join(wanted, "row_id").dropDuplicates(["row_id"])
    return texts.select("set_id", "text", F.explode("places").alias("place")).groupBy(
        "place.group", "place.i", "place.j").applyInArrow(_compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, block: int = 400_000, crowd: int = 20_000) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked when at least 75 % of their five-word shingles
    (A-Z in lower case) are common to both; the component is the smallest id
    that links lead to, and that document is kept.  A text of fewer than five
    words has one shingle; a null text, or one without words, has none and is
    linked with nothing.  Rows with equal ids are one document if their texts
    are linked.  Of a group without any id, all stay.  ``block`` is the number of shingles compared in one
    go, ``crowd`` the number of signatures.
    """
    ship_package(docs.sparkSession)
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_id"), "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    signed = stored(rows.mapInArrow(_signed, f"doc_id {id_type}, row_id long, n_shingles long, set_id long, signature binary"), "signatures")
    sets = stored(signed.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("least"), F.min("row_id").alias("row_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("signature").alias("signature"), F.count("*").alias("copies")), "sets")
    member = stored(_families(sets, crowd), "families")
    groups = connected_components(_linked_sets(rows.select("row_id", "text"), member, block))
    # only sets with a link or with several documents can lead to another id than a document's own
    named = stored(sets.join(groups, F.col("set_id") == F.col("node"), "left").where("component is not null or copies > 1").select(
        "set_id", "least", F.coalesce("component", "set_id").alias("group")), "groups")
    answer = named.join(named.groupBy("group").agg(F.min("least").alias("component_id")), "group").select(
        F.col("set_id").alias("named"), "component_id")
    found = signed.join(answer, (F.col("set_id") == F.col("named")) & (F.col("n_shingles") > 0), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of every group of near-duplicates; columns stay as they are."""
    dropped = stored(near_duplicate_groups(docs).groupBy(F.col("doc_id").alias("_dropped")).agg(
        F.bool_or("kept").alias("_kept")).where("not _kept").select("_dropped"), "dropped")
    # only documents that may be among the dropped ones are sent anywhere
    sure, unsure = (perhaps_in(docs, docs["doc_id"], dropped, F.col("_dropped"), found) for found in (False, True))
    return sure.union(unsure.join(dropped, docs["doc_id"].eqNullSafe(dropped["_dropped"]), "left_anti"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, and whether it is the one to keep."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
