"""Mixing a corpus to target weights by repeating documents.

Every source gets a target number of words.  The ratio of target to words at
hand is the source's repetition rate: each document is taken floor(rate)
times, and once more with a probability equal to the fraction, decided by a
hash of its id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalstream.llm.common import WORD, read_table, stored


def word_count(text: Column) -> Column:
    """Number of words in ``text`` as a long; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, max_repeats: float) -> DataFrame:
    """Add ``target`` to a table with one row per source (``source``, ``source_size``).

    Sources in code-point order (null last) take the ``weights`` in turn and
    share ``share`` times all words.  No target exceeds ``max_repeats`` times
    its source; what that cuts off is shared again by weight among the rest.
    The sources that reach their limit are those with the smallest limit per
    unit of weight, so one ordered pass finds them.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    everyone = Window.partitionBy()
    limited = sources.select("source", "source_size", weight.alias("weight"),
                             (F.col("source_size") * float(max_repeats)).alias("limit"))
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    budget = F.sum("source_size").over(everyone) * float(share)
    left = budget - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    left_weight = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    marked = limited.select("*", budget.alias("budget"),
                            (F.col("limit") * left_weight <= F.col("weight") * left).alias("full"))
    free = F.col("budget") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everyone)
    free_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everyone)
    return marked.select("source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(
        free * F.col("weight") / free_weight).alias("target"))


def _copies(key: Column, rate: Column, seed: Column) -> Column:
    """floor(rate) copies, and one more where the hash of key and seed falls below the fraction."""
    draw = F.shiftrightunsigned(F.xxhash64(key, seed), 11) / float(2**53)
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def repetition_plan(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                    max_repeats: float = 2, seeds: int = 16) -> DataFrame:
    """One row per source: ``source, source_size, target, rate, seed``.

    ``sizes`` has ``doc_id, source, size``.  A few long documents can make one
    draw miss its target by far, so ``seeds`` draws are totalled in one
    aggregation and each source keeps the one that comes nearest.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sources, weights, share, max_repeats).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)), "mix-targets")
    drawn = sizes.join(targets.select(F.col("source").alias("of"), "rate"), F.col("source").eqNullSafe(F.col("of")))
    totals = drawn.groupBy("of").agg(F.array(*[
        F.sum(F.col("size") * _copies(F.col("doc_id"), F.col("rate"), F.lit(s))) for s in range(seeds)]).alias("totals"))
    miss = F.transform("totals", lambda total, s: F.struct(F.abs(total - F.col("target")).alias("miss"), s.alias("seed")))
    return targets.join(totals, F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "source_size", "target", "rate", F.array_min(miss)["seed"].alias("seed"))


def _with_plan(rows: DataFrame, sizes: DataFrame, **settings) -> DataFrame:
    """Join ``rows`` (``doc_id``, ``source`` and more) with their source's plan and add ``copies``."""
    plan = stored(repetition_plan(sizes, **settings), "mix-plan").withColumnRenamed("source", "of")
    return rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "copies", _copies(F.col("doc_id"), F.col("rate"), F.col("seed")))


def _sizes(docs: DataFrame) -> DataFrame:
    return stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")


def mix_sources(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with every document repeated as its source's target asks.

    Needs ``doc_id``, ``text`` and ``source``; all columns are kept as they
    are, whatever their names.  Settings are those of
    :func:`repetition_plan`.  Null text has no words, a null source is a
    source of its own, rows that repeat an id are drawn alike, and an empty
    table gives an empty one.  The same rows give the same mix every time.
    """
    rows = docs.select("doc_id", "source", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    planned = _with_plan(rows, _sizes(docs), **settings)
    return planned.select("doc", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("doc.*")


def mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the words it holds and how many of them the mix takes."""
    sizes = _sizes(read_table(spark, tables_dir, "documents"))
    return _with_plan(sizes, sizes).select("doc_id", "size", "source_size", "target",
                                           (F.col("size") * F.col("copies")).alias("taken"))
