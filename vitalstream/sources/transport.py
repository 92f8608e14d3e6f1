"""Message transports: a Kafka topic, or a folder of Parquet files shaped like one.

Both carry broker records (key, value, topic, partition, offset, timestamp,
timestampType).  Kafka serves deployments; the folder transport serves local
runs, tests and replays.  A folder topic holds one sub-folder per publish or
micro-batch (``batch=<label>``), so a stream reads each as it lands and an
idempotent writer can replace a sub-folder when a micro-batch is replayed.

The Kafka paths need the Spark Kafka connector on the classpath
(``spark-sql-kafka-0-10``); they are written against its documented options.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalstream.sources import fs

BROKER_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
BROKER_COLUMNS = [f.name for f in BROKER_SCHEMA.fields]


@dataclass(frozen=True)
class Transport:
    """Where keyed messages travel.  Build with ``Transport.kafka`` or ``Transport.folder``."""

    kind: str
    topic: str
    path: str | None = None
    options: dict = field(default_factory=dict)

    @classmethod
    def kafka(cls, topic: str, bootstrap_servers: str, **options: str) -> "Transport":
        return cls("kafka", topic, None, {"kafka.bootstrap.servers": bootstrap_servers, **options})

    @classmethod
    def folder(cls, path: str, topic: str) -> "Transport":
        return cls("folder", topic, path.rstrip("/"))

    @property
    def is_folder(self) -> bool:
        return self.kind == "folder"


def read_batch(spark: SparkSession, t: Transport) -> DataFrame:
    """Everything the topic holds, as a batch DataFrame of broker records."""
    if t.is_folder:
        return spark.read.schema(BROKER_SCHEMA).parquet(t.path).select(*BROKER_COLUMNS)
    return (spark.read.format("kafka").options(**t.options).option("subscribe", t.topic)
            .option("startingOffsets", "earliest").option("endingOffsets", "latest").load()
            .select(*BROKER_COLUMNS))


def read_stream(spark: SparkSession, t: Transport, starting: str = "earliest",
                max_per_trigger: int | None = None, fail_on_data_loss: bool = False) -> DataFrame:
    """The topic as a streaming DataFrame of broker records.

    ``starting`` is 'earliest' or 'latest' (applies to a new checkpoint only;
    for a folder, 'latest' is applied by the job that primes its checkpoint).
    ``max_per_trigger`` caps offsets (Kafka) or files (folder) per micro-batch.
    Lost offsets do not stop the stream unless ``fail_on_data_loss``.
    """
    if t.is_folder:
        reader = spark.readStream.schema(BROKER_SCHEMA)
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(max_per_trigger))
        return reader.parquet(t.path).select(*BROKER_COLUMNS)
    reader = (spark.readStream.format("kafka").options(**t.options).option("subscribe", t.topic)
              .option("startingOffsets", starting).option("failOnDataLoss", str(fail_on_data_loss).lower()))
    if max_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_per_trigger))
    return reader.load().select(*BROKER_COLUMNS)


def _next_offset(spark: SparkSession, t: Transport) -> int:
    """One past the largest offset already in a folder topic (0 when empty).

    Each publish leaves a one-row mark with its next offset in ``_marks``
    (hidden from readers, like every name starting with an underscore), so
    only sub-folders without a mark are scanned: those filled by ``land``, and
    one whose publisher stopped early.  Publish to a folder topic from one
    job at a time.
    """
    marked = fs.list_dirs(spark, f"{t.path}/_marks")
    others = [f"{t.path}/{d}" for d in fs.list_dirs(spark, t.path) if d.startswith("batch=") and d not in marked]
    ends = []
    if marked:
        ends.append(spark.read.schema("next_offset long").parquet(f"{t.path}/_marks").agg(F.max("next_offset")).first()[0])
    if others:
        ends.append(spark.read.schema(BROKER_SCHEMA).parquet(*others).agg(F.max("offset") + 1).first()[0])
    return max((int(e) for e in ends if e is not None), default=0)


def as_records(messages: DataFrame, t: Transport, first_offset: int, timestamp: Column | None = None) -> DataFrame:
    """Give key/value rows a broker envelope for a folder topic.

    The writing task's partition id is the topic partition and each task
    numbers its rows from ``first_offset``, so (partition, offset) is unique
    within the topic.
    """
    pid = F.spark_partition_id()
    row_in_task = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    return messages.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit(t.topic).alias("topic"), pid.alias("partition"),
        (F.lit(first_offset) + row_in_task).alias("offset"),
        (timestamp if timestamp is not None else F.current_timestamp()).alias("timestamp"),
        F.lit(0).alias("timestampType"))


def publish(messages: DataFrame, t: Transport, label: str | None = None) -> int:
    """Send key/value rows to the topic, without pacing; returns the number sent.

    Kafka assigns partitions and offsets itself; a folder topic gets them
    from ``as_records`` in a new ``batch=<label>`` sub-folder.
    """
    cached = messages.select("key", "value").persist()
    try:
        sent = cached.count()
        if t.is_folder:
            spark = messages.sparkSession
            label = label or uuid.uuid4().hex[:12]
            first = _next_offset(spark, t)
            target = f"{t.path}/batch={label}"
            as_records(cached, t, first).write.mode("overwrite").parquet(target)
            # Offsets run from ``first`` within each writing task.
            top = spark.read.schema(BROKER_SCHEMA).parquet(target).agg(F.max("offset").alias("m")).first()["m"]
            spark.createDataFrame([(first if top is None else int(top) + 1,)], "next_offset long") \
                .write.mode("overwrite").parquet(f"{t.path}/_marks/batch={label}")
        else:
            cached.select(F.col("key").cast("binary"), F.col("value").cast("binary")) \
                .write.format("kafka").options(**t.options).option("topic", t.topic).save()
        return sent
    finally:
        cached.unpersist()


def land(records: DataFrame, t: Transport, label: str) -> None:
    """Write rows that already carry a broker envelope into a folder topic,
    replacing the ``batch=<label>`` sub-folder (idempotent for a replayed
    micro-batch)."""
    if not t.is_folder:
        raise ValueError("only a folder topic can take landed broker records")
    typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in BROKER_SCHEMA.fields]
    records.select(*typed).write.mode("overwrite").parquet(f"{t.path}/batch={label}")
