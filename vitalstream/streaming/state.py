"""State that a stream keeps beside its checkpoint: tables in a fixed number of folders.

Each micro-batch writes a whole new table from the one before it.  The folders
are used in turn, so the table before stays whole until the new one is
complete: a micro-batch that is run again after a stop starts from the same
state and gives the same result, and nothing has to be cleaned up.  A state
folder belongs to one checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.operators.messages import RECORD_ID
from vitalstream.operators.offsets import inside, intervals_of, merged, size
from vitalstream.sources import fs

BATCH = "batch="


class Tables:
    """Tables named by the micro-batch that wrote them, in ``count`` folders under ``path``."""

    def __init__(self, spark: SparkSession, path: str, count: int = 2):
        self.spark, self.path, self.count = spark, path, count

    def _folders(self) -> dict[int, int]:
        """The complete table in each folder, by its micro-batch."""
        found = {}
        for i in range(self.count):
            if fs.exists(self.spark, f"{self.path}/{i}/_SUCCESS"):
                found |= {int(d.removeprefix(BATCH)): i for d in fs.list_dirs(self.spark, f"{self.path}/{i}") if d.startswith(BATCH)}
        return found

    def batches(self, before: int | None = None) -> list[int]:
        return sorted(b for b in self._folders() if before is None or b < before)

    def read(self, *batches: int) -> DataFrame:
        folders = self._folders()
        return self.spark.read.parquet(*(f"{self.path}/{folders[b]}/{BATCH}{b}" for b in batches))

    def newest(self, before: int | None = None) -> DataFrame | None:
        """The newest table, or the newest one of a micro-batch ``before`` this one."""
        batches = self.batches(before)
        return self.read(batches[-1]) if batches else None

    def write(self, table: DataFrame, batch: int) -> None:
        """Write the table of a micro-batch over the oldest one.  An empty table is not written."""
        used = self._folders()
        free = [i for i in range(self.count) if i not in used.values()]
        folder = used[batch] if batch in used else free[0] if free else used[min(used)]
        table.withColumn("batch", F.lit(batch)).write.mode("overwrite").partitionBy("batch").parquet(f"{self.path}/{folder}")


def new_records(records: DataFrame, batch: int, path: str) -> DataFrame:
    """Leave out the records that an earlier micro-batch has, however long ago, and remember the others.

    Copies within ``records`` stay.  Only intervals of offsets are kept, in
    ``path``, so their number doesn't grow with the number of micro-batches.
    Pass ``records`` persisted: they are read more than once.
    """
    tables = Tables(records.sparkSession, path)
    earlier, own = tables.newest(before=batch), intervals_of(records).persist()
    try:
        if earlier is None:
            tables.write(own, batch)
            return records
        tables.write(merged(earlier.unionByName(own)), batch)
        # without copies the sizes add up, and the messages themselves need no join
        length = F.col("last") - F.col("first") + 1
        parts = earlier.select(length.alias("n")).unionByName(own.select(length.alias("n"))).unionByName(tables.read(batch).select((-length).alias("n")))
        return records if parts.agg(F.sum("n")).first()[0] == 0 else records.join(inside(records, earlier), RECORD_ID, "left_anti")
    finally:
        own.unpersist()


def remembered(spark: SparkSession, path: str) -> DataFrame:
    """``topic, messages``: the records that ``new_records`` has seen."""
    intervals = Tables(spark, path).newest()
    return spark.createDataFrame([], "topic string, messages long") if intervals is None else size(intervals)


class KeyedRows:
    """A keyed table that grows by micro-batches: a whole table, and the changes of a few batches since.

    ``combine`` makes one row for each key out of several, whatever their
    order.  Every ``every`` batches the changes are taken into the whole table,
    so a reader opens a fixed number of folders.
    """

    def __init__(self, spark: SparkSession, path: str, combine: Callable[[DataFrame], DataFrame], every: int = 8):
        self.combine, self.every = combine, every
        self.whole, self.changes = Tables(spark, f"{path}/whole"), Tables(spark, f"{path}/changes", 2 * every)

    def read(self, before: int | None = None) -> DataFrame | None:
        """The table as it is, or as a micro-batch found it."""
        base = max(self.whole.batches(before), default=-1)
        later = [b for b in self.changes.batches(before) if b > base]
        parts = ([self.whole.read(base)] if base >= 0 else []) + ([self.changes.read(*later)] if later else [])
        return self.combine(reduce(DataFrame.unionByName, parts)) if parts else None

    def write(self, changes: DataFrame, batch: int) -> None:
        self.changes.write(changes, batch)
        if batch - max(self.whole.batches(before=batch), default=-1) >= self.every:
            now = self.read(before=batch + 1)
            if now is not None:
                self.whole.write(now, batch)
