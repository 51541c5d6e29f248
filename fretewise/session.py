"""Session settings and shared storage locations.

Jobs that persist intermediate or published tables write under the shared
folder the cluster names in ``spark.checkpoint.dir``; a default is set only
when the session has none (local runs and tests).
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (latest report per order, hourly counts) grows with the
    # number of keys; RocksDB keeps it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app: str = "fretewise", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume (UTC, AQE on, UI off)."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession, default: str | None = None) -> str:
    """Shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``.  When the session has none (local
    runs), ``default`` or a folder under the system temporary directory is
    used and installed as the context's checkpoint folder.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and default is None and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder; a machine-local folder is lost with its executor")
    if not root:
        root = default or os.path.join(os.environ.get("TMPDIR", "/tmp"), "fretewise-checkpoints")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, as Hadoop resolves it; the same whatever the current directory of a URI's reader."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(found).toString().rstrip("/")


def dataset_folder(spark: SparkSession, data_dir: str, job: str) -> str:
    """Stable output folder of ``job`` for the input tables in ``data_dir``.

    The same input always maps to the same folder, so a rerun replaces the
    earlier output instead of adding to it.
    """
    tag = hashlib.sha1(qualified_path(spark, data_dir).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/fretewise/{tag}/{job}"


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of the file or folder ``path``, 0 if there is none."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getContentSummary(found).getLength() if fs.exists(found) else 0


@contextmanager
def at_least_tasks(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Inside, scans and shuffles are cut into ``tasks`` parts or more, as far as the session doesn't do so itself.

    What a task sorts or holds then doesn't grow with the input, and stays in
    memory.  Adaptive execution joins parts that turn out small.
    """
    raised = {"spark.sql.shuffle.partitions": "200", "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)}
    before = {name: spark.conf.get(name, None) for name in raised}
    changed = [name for name, usual in raised.items() if int(before[name] or usual) < tasks]
    try:
        for name in changed:
            spark.conf.set(name, str(tasks))
        yield
    finally:
        for name in changed:
            if before[name] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, before[name])


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` (never reused)."""
    return f"{checkpoint_root(spark)}/fretewise/runs/{job}-{uuid.uuid4().hex[:12]}"
