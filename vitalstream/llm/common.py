"""Small helpers shared by the corpus jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstream.session import ship_package, work_dir
from vitalstream.sources.tables import read_table

#: A word: a run of characters other than the ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"

#: Rows, of 64 bits each, in the filter of :func:`perhaps_in`.
FILTER_ROWS = 2**20

__all__ = ["WORD", "digest", "perhaps_in", "read_table", "sampled", "ship_package", "stored"]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and read it back.

    Later steps start from the written rows, so a lost executor costs no
    recomputation of what came before.
    """
    path = f"{work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sampled(key: Column | str, share: float) -> Column:
    """Whether a row falls into a share of all rows, by a hash of its key; exact to the last of 64 bits."""
    return F.xxhash64(key) <= F.lit(max(round(share * 2**64) - 1, 0) - 2**63)


def digest(text: Column) -> Column:
    """A 128-bit hash that stands for a whole text in joins and groupings."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit("second"), text).alias("b"))


def perhaps_in(rows: DataFrame, key: Column, wanted: DataFrame, wanted_key: Column, found: bool = True) -> DataFrame:
    """The ``rows`` whose key may be one of the wanted keys, or, if not ``found``, those whose key is surely none.

    Looks keys up in a bitmap of fixed size (a Bloom filter with one hash,
    ``FILTER_ROWS`` rows at most), so nothing is shuffled but the bitmap.  Use
    it before an exact join: rows let through by chance cost only traffic.
    """
    place = lambda k: F.shiftrightunsigned(F.xxhash64(k), 44)
    bit = lambda k: F.call_function("shiftleft", F.lit(1).cast("long"), F.xxhash64(k).bitwiseAND(F.lit(63)).cast("int"))
    marks = wanted.select(place(wanted_key).alias("_place"), bit(wanted_key).alias("_bit")).groupBy("_place").agg(
        F.bit_or("_bit").alias("_bits"))
    return rows.join(F.broadcast(marks), (place(key) == marks["_place"]) & (marks["_bits"].bitwiseAND(bit(key)) != 0),
                     "left_semi" if found else "left_anti")
