"""Session settings, the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the engine is designed around.  Time zone UTC keeps timestamp
# display and any session-zone function consistent with the epoch columns.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    # Joins on (ticker, Date, ...) may reuse an existing (ticker, Date) hash
    # partitioning on both sides; a ticker-day is a bounded group, so this
    # never concentrates a hot ticker in one task.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}

# Set only where the session has no value of its own.  Filled bars are several
# times their shuffled size, and each sort of a day's window passes holds them in
# memory: partitions of the default 64 MB would take gigabytes per task.
# Partitions are merged up to that size but never split, so shuffles start with many:
# else a task's sorts would grow with the table, and spill.
DEFAULT_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "400",
                # A task that reads lines holds them all, several times their stored size, until it has dealt them out.
                "spark.sql.files.maxPartitionBytes": "32m",
                # Prices take a fifth less room than with snappy.
                "spark.sql.parquet.compression.codec": "zstd",
                # A task writes a few tickers at once.  With one file open at a time it would sort all its bars first, and
                # spill them where a ticker is large.
                "spark.sql.maxConcurrentOutputFileWriters": "50"}

# Largest row count a dimension table may have to be shipped to every task.
BROADCAST_MAX_ROWS = 2_000_000

_row_counts: dict[int, int] = {}
_own_roots: dict[str, str] = {}


def build_session(master: str = "local[*]", app_name: str = "minuteflow",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings (for scripts and tests)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended(spark: SparkSession) -> None:
    """Set the session-level SQL settings the operators expect."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    for key, value in DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """Shared folder for written tables and checkpoints.

    It is the cluster's `spark.checkpoint.dir`.  Only a local-mode session
    without that setting gets a fresh temporary folder, the same one for the
    whole application.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        app = spark.sparkContext.applicationId
        if app not in _own_roots:
            if not spark.sparkContext.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
            _own_roots[app] = tempfile.mkdtemp(prefix="minuteflow-")
        root = _own_roots[app]
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_location(spark: SparkSession, kind: str) -> str:
    """A fresh, never used path under the work root for one output."""
    return f"{work_root(spark)}/minuteflow/{kind}/{uuid.uuid4().hex}"


def stored(df: DataFrame, kind: str) -> DataFrame:
    """The rows written to a fresh folder and read back: computed once, and kept when executors are lost."""
    path = new_location(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Filesystem path of a 'file:' URI (local-mode helpers only)."""
    return path[len("file:"):] if path.startswith("file:") else path


def row_count(df: DataFrame) -> int:
    """Row count of a small table, remembered per logical plan."""
    key = df.semanticHash()
    if key not in _row_counts:
        _row_counts[key] = df.count()
    return _row_counts[key]


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only when the table is proven small by counting it.

    Beyond the bound the table is returned as is and the join is planned as a
    shuffle join (sort-merge or shuffled hash, re-planned by AQE at run time).
    """
    if row_count(df) <= max_rows:
        return F.broadcast(df)
    return df


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Functions run by `applyInPandas` refer to package modules; executors get
    the package as a zip through `addPyFile`, as with `--py-files`.
    """
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    import importlib.util
    import zipfile
    if importlib.util.find_spec("minuteflow") is None:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="minuteflow-pkg-"), "minuteflow.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _shipped.add(app)
