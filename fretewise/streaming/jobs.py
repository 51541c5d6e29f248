"""Structured Streaming jobs over the tracking and sales feeds.

Each job reads its feed as a file stream, keeps its state in a checkpoint
under the session's shared checkpoint folder (one stable folder per input,
so a rerun resumes instead of starting over) and writes its result as a
table.  Nothing is dropped as late: the jobs carry no watermark, because
the business rules let old reports still win or count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fretewise.config import TEST_ORDER_KEY
from fretewise.operators.quality import exclude_test_records
from fretewise.plans.etl import REPORT_ORDER, reconcile
from fretewise.session import dataset_folder
from fretewise.sources.feeds import ingest_oms, ingest_tms, read_oms
from fretewise.streaming.changelog import (
    maybe_snapshot,
    read_current,
    read_stream_table,
    run_to_completion,
    write_batch,
)

STATE_VERSION = "v4"

LATEST_SCHEMA = T.StructType([
    T.StructField("cod_pedido_entrega", T.StringType()),
    T.StructField("razao_social", T.StringType()),
    T.StructField("dt_entrega_efetiva", T.DateType()),
    T.StructField("delivered_text", T.StringType()),
    T.StructField("vlr_custo_frete_real", T.DecimalType(12, 2)),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("report_count", T.LongType()),
])


def _folder(spark: SparkSession, data_dir: str, job: str) -> str:
    return dataset_folder(spark, data_dir, f"streams/{job}-{STATE_VERSION}")


def latest_report_stream(reports: DataFrame) -> DataFrame:
    """Streaming aggregation: per order key, the latest whole report and the report count."""
    tms = ingest_tms(reports)
    rest = [c for c in tms.columns if c != "cod_pedido_entrega" and c not in REPORT_ORDER]
    agg = tms.groupBy("cod_pedido_entrega").agg(
        F.max(F.struct(*REPORT_ORDER, *rest)).alias("_r"), F.count(F.lit(1)).alias("report_count")
    )
    return agg.select("cod_pedido_entrega", *[F.col(f"_r.{c}").alias(c) for c in LATEST_SCHEMA.names[1:-1]],
                      "report_count")


def maintain_latest_reports(spark: SparkSession, data_dir: str, out: str | None = None,
                            on_batch=None) -> str:
    """Run the latest-report stream into a keyed change log; returns the log folder.

    ``on_batch(log_folder, batch_id)`` runs after each batch is logged, for
    tables derived from the keyed state.
    """
    base = out or _folder(spark, data_dir, "latest_report")
    log_folder = f"{base}/table"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, log_folder, batch_id)
        maybe_snapshot(spark, log_folder, ["cod_pedido_entrega"], LATEST_SCHEMA, batch_id)
        if on_batch is not None:
            on_batch(log_folder, batch_id)

    stream = latest_report_stream(read_stream_table(spark, data_dir, "tms_deliveries"))
    run_to_completion(stream, f"{base}/_checkpoint", handle, "update")
    return log_folder


def latest_report_table(spark: SparkSession, log_folder: str) -> DataFrame:
    """The keyed latest-report table: each key's row from its most recent batch."""
    return read_current(spark, log_folder, ["cod_pedido_entrega"], LATEST_SCHEMA).select(*LATEST_SCHEMA.names)


def streaming_latest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order key, the latest carrier report as reports stream in; state survives restarts."""
    return latest_report_table(spark, maintain_latest_reports(spark, data_dir))


def daily_breach_of(latest: DataFrame, orders: DataFrame, test_key: str = TEST_ORDER_KEY) -> DataFrame:
    """Breach rate per purchase day over reported orders (orders with a dated latest report)."""
    rec = reconcile(orders, latest, test_key)
    rows = rec.where(F.col("dt_compra").isNotNull() & (F.col("imputado") == 0))
    return rows.groupBy("dt_compra").agg(
        F.count(F.lit(1)).alias("delivered"), F.count_if(F.col("flg_atraso") == 1).alias("late")
    ).withColumn("breach_pct", (F.col("late") * 100.0 / F.col("delivered")).cast("double"))


DAILY_SCHEMA = "dt_compra date, delivered bigint, late bigint, breach_pct double"


def stream_daily_breach_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase day breach rate, refreshed after every batch of streamed reports.

    Reports stream in against the static sales feed; a corrected report
    replaces the earlier one.  After each micro-batch only the purchase days
    of the orders whose latest report changed are recomputed from the keyed
    report state; the day table (one row per calendar day, so small by
    nature) is then written as a new version with those days replaced.  A
    replayed batch rewrites its own version.
    """
    base = _folder(spark, data_dir, "daily_breach")
    versions = f"{base}/daily"
    orders = exclude_test_records(ingest_oms(read_oms(spark, data_dir)), "id_pedido_oms")
    keyed_orders = orders.select("id_pedido_oms", "dt_compra").where(F.col("dt_compra").isNotNull())

    def refresh(log_folder: str, batch_id: int) -> None:
        changed = spark.read.schema(LATEST_SCHEMA).parquet(f"{log_folder}/batch_id={batch_id}").select(
            F.col("cod_pedido_entrega").alias("_k"))
        touched = keyed_orders.join(changed, keyed_orders["id_pedido_oms"] == changed["_k"], "left_semi")
        days = touched.select("dt_compra").distinct()
        fresh = daily_breach_of(latest_report_table(spark, log_folder), orders.join(days, "dt_compra", "left_semi"))
        earlier = [v for v in _versions(spark, versions) if v < batch_id]
        table = fresh.select("dt_compra", "delivered", "late", "breach_pct")
        if earlier:
            kept = spark.read.schema(DAILY_SCHEMA).parquet(f"{versions}/v={earlier[-1]}").join(days, "dt_compra", "left_anti")
            table = kept.unionByName(table)
        table.coalesce(1).write.mode("overwrite").parquet(f"{versions}/v={batch_id}")

    maintain_latest_reports(spark, data_dir, base, on_batch=refresh)
    done = _versions(spark, versions)
    if not done:
        return spark.createDataFrame([], DAILY_SCHEMA)
    return spark.read.schema(DAILY_SCHEMA).parquet(f"{versions}/v={done[-1]}")


def _versions(spark: SparkSession, folder: str) -> list[int]:
    """Complete versions (with a success marker) under ``folder``, ascending."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/v=*/_SUCCESS")
    statuses = pattern.getFileSystem(conf).globStatus(pattern) or []
    return sorted(int(st.getPath().getParent().getName().split("=", 1)[1]) for st in statuses)


HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("razao_social", T.StringType()), T.StructField("cod_pedido_entrega", T.StringType()),
    T.StructField("reports", T.LongType()),
])
HOURLY_KEYS = ["window_start", "window_end", "razao_social", "cod_pedido_entrega"]


def _log_batch(spark: SparkSession, folder: str, keys, schema):
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, folder, batch_id)
        maybe_snapshot(spark, folder, keys, schema, batch_id)
    return handle


def stream_report_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports and distinct orders per carrier name and hour of arrival, over the whole stream.

    The stream keeps one state row per (hour, name, order key) with its
    report count; distinct orders are the state rows of an (hour, name).
    """
    base = _folder(spark, data_dir, "hourly_counts")
    log_folder = f"{base}/table"
    reports = read_stream_table(spark, data_dir, "tms_deliveries")
    per_key = reports.groupBy(
        F.window("received_at", "1 hour").alias("w"), "razao_social", "cod_pedido_entrega"
    ).agg(F.count(F.lit(1)).alias("reports"))
    per_key = per_key.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                             "razao_social", "cod_pedido_entrega", "reports")
    run_to_completion(per_key, f"{base}/_checkpoint", _log_batch(spark, log_folder, HOURLY_KEYS, HOURLY_SCHEMA),
                      "update")
    state = read_current(spark, log_folder, HOURLY_KEYS, HOURLY_SCHEMA)
    return state.groupBy("window_start", "window_end", "razao_social").agg(
        F.sum("reports").cast("long").alias("reports"), F.count(F.lit(1)).alias("orders")
    )


def stream_late_report_quarantine(spark: SparkSession, data_dir: str, max_delay_days: int = 14) -> DataFrame:
    """Quarantine reports received more than ``max_delay_days`` after the midnight of their delivery date.

    A stateless filter written with the file sink, whose commit log makes
    the quarantine table exactly-once across restarts.
    """
    base = _folder(spark, data_dir, f"late_quarantine_{max_delay_days}d")
    table = f"{base}/quarantine"
    tms = ingest_tms(read_stream_table(spark, data_dir, "tms_deliveries"))
    midnight = F.col("dt_entrega_efetiva").cast("timestamp_ntz")
    seconds = F.timestamp_diff("SECOND", midnight, F.col("received_at"))
    late = tms.where(
        F.col("dt_entrega_efetiva").isNotNull() & (F.col("received_at") > midnight + F.make_dt_interval(F.lit(max_delay_days)))
    ).select("cod_pedido_entrega", "razao_social", "dt_entrega_efetiva", "received_at",
             F.floor(seconds / 86400).cast("int").alias("delay_days"))
    query = (late.writeStream.format("parquet").option("path", table)
             .option("checkpointLocation", f"{base}/_checkpoint").outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(late.schema).parquet(table)


def stream_unreported_orders(spark: SparkSession, data_dir: str, wait_days: int = 20,
                             test_key: str = TEST_ORDER_KEY) -> DataFrame:
    """Sales orders with no report received by ``ingested_at + wait_days`` (earlier reports count).

    Both feeds stream: sales rows are appended to an order table (file sink,
    exactly-once), and reports keep the earliest arrival per order key as
    streaming state.  An order is due when no report arrived by its deadline.
    """
    base = _folder(spark, data_dir, f"unreported_{wait_days}d")
    orders_table = f"{base}/orders"
    first_log = f"{base}/first_report"
    orders = exclude_test_records(read_stream_table(spark, data_dir, "oms_orders"), "id_pedido_oms", test_key)
    orders = orders.select("src_seq", "id_pedido_oms", "id_transportadora", "ingested_at")
    q = (orders.writeStream.format("parquet").option("path", orders_table)
         .option("checkpointLocation", f"{base}/_checkpoint_orders").outputMode("append")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    firsts = read_stream_table(spark, data_dir, "tms_deliveries").groupBy("cod_pedido_entrega").agg(
        F.min("received_at").alias("first_received")
    )
    schema = T.StructType([T.StructField("cod_pedido_entrega", T.StringType()),
                           T.StructField("first_received", T.TimestampNTZType())])
    run_to_completion(firsts, f"{base}/_checkpoint_reports",
                      _log_batch(spark, first_log, ["cod_pedido_entrega"], schema), "update")
    first = read_current(spark, first_log, ["cod_pedido_entrega"], schema)
    due = spark.read.schema(orders.schema).parquet(orders_table).withColumn(
        "due_at", F.col("ingested_at") + F.make_dt_interval(F.lit(wait_days))
    )
    joined = due.join(first, due["id_pedido_oms"] == first["cod_pedido_entrega"], "left")
    return joined.where(F.col("first_received").isNull() | (F.col("first_received") > F.col("due_at"))).select(
        "src_seq", "id_pedido_oms", "id_transportadora", "ingested_at", "due_at"
    )
