"""Running a stream to completion and keeping keyed results as a change log.

A streaming aggregation in ``update`` mode emits, per micro-batch, only the
keys whose state changed.  ``foreachBatch`` writes those rows under
``batch_id=<n>``, overwriting that folder if the batch is replayed after a
restart, so a batch is never counted twice.  The current table is the row
of the highest batch per key (merge on read, one map-side-combined
aggregate).  The stream's own checkpoint holds the source offsets and the
aggregation state, so a restart resumes after the last committed batch.

Every ``snapshot_every`` batches the current rows are written as a snapshot
(``_snapshots/upto=<n>``); readers take the newest complete snapshot plus
the batches after it, so a refresh reads the recent changes rather than the
whole history.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fretewise import schemas


def read_stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read table ``name`` of ``data_dir`` as a file stream under its declared schema.

    A table stored as a folder of files streams that folder; a single file
    streams its parent folder filtered to that file name.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    stored = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if stored.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(stored).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def run_to_completion(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None],
                      output_mode: str = "update") -> None:
    """Process everything available now, then stop; resumable from ``checkpoint``."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``batch_id=<n>``; a replay replaces them."""
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def read_log(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """All logged rows with their ``batch_id`` (empty when nothing was logged yet)."""
    full = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
    try:
        return spark.read.schema(full).parquet(folder)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], full)


def _snapshots(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids of the complete snapshots of ``folder`` (those with a success marker)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/_snapshots/upto=*/_SUCCESS")
    statuses = pattern.getFileSystem(conf).globStatus(pattern) or []
    return sorted(int(st.getPath().getParent().getName().split("=", 1)[1]) for st in statuses)


def read_current(spark: SparkSession, folder: str, keys: Sequence[str], schema: StructType) -> DataFrame:
    """Current row per key: the newest snapshot merged with the batches logged after it."""
    log = read_log(spark, folder, schema)
    snaps = _snapshots(spark, folder)
    if not snaps:
        return current_rows(log, keys)
    upto = snaps[-1]
    snapshot = spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/_snapshots/upto={upto}")
    recent = log.where(F.col("batch_id") > upto)
    merged = snapshot.withColumn("batch_id", F.lit(upto).cast("long")).unionByName(recent)
    return current_rows(merged, keys)


def maybe_snapshot(spark: SparkSession, folder: str, keys: Sequence[str], schema: StructType, batch_id: int,
                   snapshot_every: int = 20) -> None:
    """After every ``snapshot_every``-th batch, write the current rows as a snapshot."""
    if snapshot_every and (batch_id + 1) % snapshot_every == 0:
        current = read_current(spark, folder, keys, schema)
        current.select(*schema.names).write.mode("overwrite").parquet(
            f"{folder.rstrip('/')}/_snapshots/upto={batch_id}")


def current_rows(log: DataFrame, keys: Sequence[str], before_batch: int | None = None) -> DataFrame:
    """Per key, the row of the highest batch (optionally only batches before ``before_batch``)."""
    if before_batch is not None:
        log = log.where(F.col("batch_id") < before_batch)
    rest = [c for c in log.columns if c not in keys and c != "batch_id"]
    picked = log.groupBy(*keys).agg(F.max(F.struct("batch_id", *rest)).alias("_r"))
    return picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest])
