"""Session settings and the shared work folder.

Jobs write intermediate and output tables under the session's checkpoint
folder (``spark.checkpoint.dir``), which on a cluster is a shared file system
that survives the loss of executors.  Only a local-mode session with no
checkpoint folder gets a private one made here.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "vitalstream", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or return a session with the settings these jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or a folder set with ``setCheckpointDir``).
    A local-mode session without one gets a fresh private folder; any other
    session without one is an error, since machine-local folders do not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="vitalstream-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def written(df, name: str):
    """Write ``df`` as a table under the checkpoint root and read it back, so that it is computed once."""
    path = f"{work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Pandas UDFs in this package refer to its modules, so executors need the
    package: it is zipped once per application and added with ``addPyFile``
    (the programmatic form of ``--py-files``).  Nothing is done when the
    package is already importable from an installed location on the workers
    (set ``vitalstream.ship=false``).
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or spark.conf.get("vitalstream.ship", "true") == "false":
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="vitalstream-pyfiles-")
    archive = os.path.join(out_dir, "vitalstream.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def spread(df, min_partitions: int | None = None):
    """Spread rows over at least the session's task slots before CPU-heavy work.

    A scan yields one task per file split; a file with a single large row
    group cannot be split, so its rows would be decoded by one task.  When
    the plan has fewer partitions than ``min_partitions`` (default: the
    session's default parallelism) the rows are repartitioned round-robin;
    otherwise, as with any large input, ``df`` is returned unchanged.

    Call it on a scan or a micro-batch, not on a plan with a shuffle: with
    adaptive execution, counting a shuffled plan's partitions runs the shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming:
        return df
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def query_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """The session to start a streaming query in.

    A stateful streaming query keeps one state store per shuffle partition,
    fixed when its checkpoint is created.  With ``state_partitions`` the query
    runs in a child session (same SparkContext, own SQL settings) with that
    many partitions, leaving the caller's session unchanged.
    """
    if not state_partitions:
        return spark
    child = spark.newSession()
    child.conf.set("spark.sql.shuffle.partitions", str(int(state_partitions)))
    return child
