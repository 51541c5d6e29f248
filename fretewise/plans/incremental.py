"""Incremental load of a keyed order-state table, restartable after a stop.

Input batches are calendar days: sales rows by the day of ``ingested_at``,
reports by the day of ``received_at``.  The table has, for each order key, the
sales row of the largest ``src_seq`` and the latest report (ranked as in the
batch ETL), so a report that arrives before its order waits for it.

A progress log records the row count and checksums of each day.  A run applies
the days that differ.  Rows of new days only ever replace older ones.  If a
day was changed after it was applied, the stored rows that arrived on it may no longer
exist, so their orders are taken from the feeds again.

The table lies in hash buckets, each with two places.  A run writes the
buckets it touches to the place not in use; the log entry written last makes
them current.  A stop at any time leaves the old table whole.
"""

from __future__ import annotations

import json
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fretewise.config import IMPUTED_TRANSIT_DAYS, SLA_DAYS, TEST_ORDER_KEY
from fretewise.functions.columns import late_flag, lead_time_days
from fretewise.operators.quality import exclude_test_records, impute_delivery_date
from fretewise.plans.etl import REPORT_ORDER
from fretewise.session import dataset_folder
from fretewise.sources.feeds import ingest_oms, ingest_tms, read_oms, read_tms

SALES_FIELDS = ["src_seq", "id_cliente", "id_transportadora", "regiao_destino", "dt_compra", "vlr_frete_pago", "ingested_at"]
REPORT_FIELDS = REPORT_ORDER + ["dt_entrega_efetiva"]

OUTPUT_COLUMNS = ["id_pedido_oms", "src_seq", "id_cliente", "id_transportadora", "regiao_destino", "dt_compra",
                  "vlr_frete_pago", "razao_social", "dt_entrega_efetiva", "vlr_custo_frete_real", "imputado",
                  "lead_time_dias", "flg_atraso"]


def _sales_rows(oms: DataFrame) -> DataFrame:
    return oms.select(F.col("id_pedido_oms").alias("order_key"), F.struct(*SALES_FIELDS).alias("sales"),
                      F.lit(None).cast(_report_type()).alias("report"))


def _report_type() -> str:
    return ("struct<received_at:timestamp_ntz,razao_social:string,delivered_text:string,"
            "vlr_custo_frete_real:decimal(12,2),dt_entrega_efetiva:date>")


def _sales_type() -> str:
    return ("struct<src_seq:bigint,id_cliente:string,id_transportadora:int,regiao_destino:int,dt_compra:date,"
            "vlr_frete_pago:decimal(12,2),ingested_at:timestamp_ntz>")


def _report_rows(tms: DataFrame) -> DataFrame:
    return tms.select(F.col("cod_pedido_entrega").alias("order_key"), F.lit(None).cast(_sales_type()).alias("sales"),
                      F.struct(*REPORT_FIELDS).alias("report"))


def state_view(state: DataFrame, impute_days: int = IMPUTED_TRANSIT_DAYS, sla_days: int = SLA_DAYS) -> DataFrame:
    """The order-state table: keys with a sales row, with delivery measures derived as in the batch ETL."""
    rows = state.where(F.col("sales").isNotNull() & F.col("order_key").isNotNull())
    flat = rows.select(
        F.col("order_key").alias("id_pedido_oms"), *[F.col(f"sales.{c}").alias(c) for c in SALES_FIELDS],
        F.col("report.razao_social").alias("razao_social"), F.col("report.dt_entrega_efetiva").alias("_report_date"),
        F.col("report.vlr_custo_frete_real").alias("vlr_custo_frete_real"),
    )
    flat = flat.withColumn("dt_entrega_efetiva", impute_delivery_date("_report_date", "dt_compra", impute_days))
    flat = flat.withColumn("imputado", F.when(F.col("_report_date").isNull(), 1).otherwise(0))
    flat = flat.withColumn("lead_time_dias", lead_time_days("dt_compra", "dt_entrega_efetiva"))
    flat = flat.withColumn("flg_atraso", late_flag("lead_time_dias", sla_days))
    return flat.select(*OUTPUT_COLUMNS)


NO_DAY = "none"  # the batch of rows without an arrival time
ROWS_IN_BUCKET = 2_000_000


def _day(arrived: str) -> Column:
    return F.coalesce(F.date_format(F.col(arrived), "yyyy-MM-dd"), F.lit(NO_DAY))


class OrderStateLoader:
    """Keeps the order state under ``folder`` up to date with both feeds."""

    def __init__(self, spark: SparkSession, oms: DataFrame, tms: DataFrame, folder: str, test_key: str = TEST_ORDER_KEY):
        self.spark, self.folder = spark, folder.rstrip("/")
        sales = _sales_rows(exclude_test_records(ingest_oms(oms), "id_pedido_oms", test_key)).withColumn("day", _day("sales.ingested_at"))
        reports = _report_rows(ingest_tms(tms)).withColumn("day", _day("report.received_at"))
        self.rows = sales.unionByName(reports)

    def log(self) -> dict:
        """The last entry of the progress log: ``days`` with their figures, and the current place of each bucket."""
        try:
            rows = self.spark.read.text(f"{self.folder}/progress").collect()
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            return {"run": 0, "days": {}, "places": []}
        return max((json.loads(r.value) for r in rows), key=lambda entry: entry["run"])

    def recorded(self) -> dict[str, list[int]]:
        """Figures of each day, as last applied."""
        return self.log()["days"]

    def present(self) -> dict[str, list[int]]:
        """Row count and two checksums of each day in the feeds now (a row for each calendar day)."""
        code = F.xxhash64("order_key", "sales", "report")
        days = self.rows.groupBy("day").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(code).alias("x"), F.sum(F.pmod(code, F.lit(1 << 24))).alias("s"))
        return {r.day: [r.n, r.x, r.s] for r in days.collect()}

    def stored(self, places: list[int]) -> DataFrame:
        """The stored rows in the current place of each bucket; a place of -1 has none yet."""
        schema = f"order_key string, sales {_sales_type()}, report {_report_type()}, place int, bucket int"
        if max(places, default=-1) < 0:
            return self.spark.createDataFrame([], schema).drop("place")
        current = F.array(*map(F.lit, places))[F.col("bucket")] == F.col("place")
        return self.spark.read.schema(schema).parquet(f"{self.folder}/table").where(current).drop("place")

    def run(self) -> DataFrame:
        """Apply every day that is new or has changed; returns the resulting order-state table."""
        log, now = self.log(), self.present()
        before, places = log["days"], log["places"]
        changed = sorted(day for day in before | now if before.get(day) != now.get(day))
        if changed:
            places = places or [-1] * max(8, sum(n for n, _, _ in now.values()) // ROWS_IN_BUCKET)
            places = self.apply(changed, [day for day in changed if day in before], places)
            entry = {"run": max(time.time_ns(), log["run"] + 1), "days": now, "places": places}
            self.spark.createDataFrame([(json.dumps(entry),)], "value string").coalesce(1).write.mode("append").text(f"{self.folder}/progress")
        return state_view(self.stored(places))

    def apply(self, changed: list[str], revised: list[str], places: list[int]) -> list[int]:
        """Merge the rows of the changed days into their buckets; returns the new places.

        Stored rows that arrived on a ``revised`` day give way to all rows that
        the feeds have for their orders.  An order that has none left keeps an
        empty row.
        """
        fields = ["order_key", "sales", "report"]
        stored, rows = self.stored(places), self.rows.where(F.col("order_key").isNotNull())
        fresh = rows.where(F.col("day").isin(changed)).select(*fields)
        if revised:
            gone = (F.col("sales").isNotNull() & _day("sales.ingested_at").isin(revised)) | (
                F.col("report").isNotNull() & _day("report.received_at").isin(revised))
            doubtful = stored.where(gone).select("order_key")
            again = rows.join(doubtful, "order_key", "left_semi").select(*fields)
            fresh = fresh.unionByName(again).unionByName(doubtful, allowMissingColumns=True)
            stored = stored.where(~gone)
        bucket = F.pmod(F.xxhash64("order_key"), F.lit(len(places))).cast("int")
        touched = [r[0] for r in fresh.select(bucket.alias("bucket")).distinct().collect()]
        merged = stored.where(F.col("bucket").isin(touched)).select(*fields).unionByName(fresh).groupBy("order_key").agg(
            F.max("sales").alias("sales"), F.max("report").alias("report"))
        moved = [int(place == 0) if b in touched else place for b, place in enumerate(places)]
        placed = merged.withColumn("bucket", bucket).withColumn("place", F.array(*map(F.lit, moved))[F.col("bucket")])
        placed.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "place", "bucket").parquet(f"{self.folder}/table")
        return moved


def order_state_upsert(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Merge each day's sales rows and reports into the keyed order-state table (resumable)."""
    folder = folder or dataset_folder(spark, data_dir, "order_state-v3")
    return OrderStateLoader(spark, read_oms(spark, data_dir), read_tms(spark, data_dir), folder).run()
