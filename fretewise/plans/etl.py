"""Batch ETL: clean and reconcile the feeds, build the star schema, audit the run.

Flow (each arrow is a DataFrame transformation):

    oms_orders --ingest--> drop test records --------------------+
                                                                  +--left join--> reconciled orders
    tms_deliveries --ingest--> latest report per order key ------+        |
                                                                  customer / carrier dimensions
                                                                           |
                                                              fact table (gap-free keys)

The tracking feed is reduced to one report per order *before* the join, so
the join never fans out.  Reconciled orders are written once to the shared
checkpoint folder and every later step reads that table, so the feeds are
scanned and joined only once per run.
"""

from __future__ import annotations

import threading
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fretewise import schemas
from fretewise.config import IMPUTED_TRANSIT_DAYS, SLA_DAYS, TEST_ORDER_KEY
from fretewise.functions.columns import late_flag, lead_time_days, month_label
from fretewise.operators.joins import lookup
from fretewise.operators.keys import default_buckets, range_bucket, surrogate_key, with_quantile_bucket
from fretewise.operators.quality import exclude_test_records, impute_delivery_date, keep_first, keep_last
from fretewise.plans.audit import audit_of
from fretewise.session import at_least_tasks, dataset_folder, fresh_folder, stored_bytes
from fretewise.sources.feeds import ingest_oms, ingest_tms, read_oms, read_table, read_tms, table_path

#: Bytes of both feeds, as Parquet, for each task at most (some 400,000 orders and their reports).
FEED_BYTES_PER_TASK = 16 << 20

# Order in which competing reports of one order are ranked: latest arrival
# first, then the greatest name, text and cost (nulls losing).
REPORT_ORDER = ["received_at", "razao_social", "delivered_text", "vlr_custo_frete_real"]

RECONCILED_COLUMNS = [
    "src_seq", "id_pedido_oms", "id_cliente", "nome_cliente", "cidade", "estado", "regiao_destino",
    "id_transportadora", "dt_compra", "vlr_frete_pago", "qtd_itens", "volume_fila_estoque",
    "dia_semana_faturamento", "cod_pedido_entrega", "razao_social", "dt_entrega_efetiva",
    "vlr_custo_frete_real", "imputado", "lead_time_dias", "flg_atraso",
]


def latest_reports(tms: DataFrame) -> DataFrame:
    """One whole report per order key (the latest), with ``report_count``.

    Keys are compared as exact text, so orphans and the monitoring probe key
    keep their own rows.  A later report with a null date still wins over an
    earlier dated one: the report is taken whole.
    """
    return keep_last(tms, ["cod_pedido_entrega"], REPORT_ORDER, count_name="report_count")


def reconcile(oms: DataFrame, latest: DataFrame, test_key: str = TEST_ORDER_KEY,
              impute_days: int = IMPUTED_TRANSIT_DAYS, sla_days: int = SLA_DAYS) -> DataFrame:
    """Left-join cleaned sales orders to their latest report and derive the delivery measures.

    Besides the published columns this keeps ``report_date`` (the report's
    own date, before imputation), ``delivered_text`` and ``ingested_at`` for
    audits.  Null keys never match; orphan reports leave no row.
    """
    orders = exclude_test_records(oms, "id_pedido_oms", test_key)
    reports = latest.select(
        "cod_pedido_entrega",
        "razao_social",
        F.col("dt_entrega_efetiva").alias("report_date"),
        "delivered_text",
        "vlr_custo_frete_real",
    )
    # Null keys never match. Their rows are dealt by position, as null would send them all to one task.
    place = F.coalesce("id_pedido_oms", F.col("src_seq").cast("string"))
    joined = orders.join(reports, (place == reports["cod_pedido_entrega"]) & orders["id_pedido_oms"].isNotNull(), "left")
    delivered = impute_delivery_date("report_date", "dt_compra", impute_days)
    lead = lead_time_days("dt_compra", "dt_entrega_efetiva")
    return joined.select(
        *[c for c in oms.columns if c != "ingested_at"],
        "cod_pedido_entrega",
        "razao_social",
        delivered.alias("dt_entrega_efetiva"),
        "vlr_custo_frete_real",
        F.when(F.col("report_date").isNull(), 1).otherwise(0).alias("imputado"),
        "report_date",
        "delivered_text",
        "ingested_at",
    ).withColumn("lead_time_dias", lead).withColumn("flg_atraso", late_flag("lead_time_dias", sla_days))


def customer_dimension(reconciled: DataFrame, buckets: int | None = None, stage=None) -> DataFrame:
    """One row per customer with the attributes of their first order; keys by first appearance.

    First appearances crowd the start of the feed, so the numbering buckets
    are quantiles of the customers' first positions, not equal-width ranges.
    ``stage`` may materialise the first-order rows, which the quantile pass
    and the numbering both read.
    """
    first = keep_first(
        reconciled.select("id_cliente", "src_seq", "nome_cliente", "cidade", "estado", "regiao_destino"),
        ["id_cliente"],
        ["src_seq"],
    )
    if stage is not None:
        first = stage(first)
    tagged = with_quantile_bucket(first, "src_seq", "_qb", buckets)
    keyed = surrogate_key(tagged, "sk_cliente", [F.col("src_seq")], F.col("_qb"))
    return keyed.select(*schemas.DIM_CUSTOMER_COLUMNS)


def carrier_dimension(reconciled: DataFrame, carrier_bounds: tuple[int, int], buckets: int | None = None) -> DataFrame:
    """One row per carrier code named from its first order's report; keys by ascending code."""
    buckets = buckets or default_buckets(reconciled)
    first = keep_first(reconciled.select("id_transportadora", "src_seq", "razao_social"), ["id_transportadora"], ["src_seq"])
    keyed = surrogate_key(
        first, "sk_transportadora", [F.col("id_transportadora")],
        range_bucket("id_transportadora", *carrier_bounds, buckets),
    )
    return keyed.select(*schemas.DIM_CARRIER_COLUMNS)


def fact_orders(reconciled: DataFrame, customers: DataFrame, carriers: DataFrame,
                buckets: int | None = None, extra: tuple = ()) -> DataFrame:
    """One fact per reconciled order with its three surrogate keys, keys by source order.

    ``extra`` reconciled columns (such as ``src_seq`` or the order's own
    region) can be carried along for jobs that need them.
    """
    # Number first: the lookups keep every row, so the bucket sizes need not see them.
    tagged = with_quantile_bucket(reconciled, "src_seq", "_qb", buckets)
    keyed = surrogate_key(tagged, "sk_pedido", [F.col("src_seq")], F.col("_qb")).drop("_qb")
    keyed = lookup(keyed, customers, "id_cliente", ["sk_cliente"])
    keyed = lookup(keyed, carriers, "id_transportadora", ["sk_transportadora"])
    return keyed.select(*schemas.FACT_COLUMNS, *extra)


class DeliveryPipeline:
    """The ETL over the tables of one folder, materialising shared steps once.

    ``stage_dir`` receives the intermediate reconciled table; by default a
    new folder under the session's checkpoint folder, so concurrent runs
    never share files.
    """

    def __init__(self, spark: SparkSession, data_dir: str, stage_dir: str | None = None,
                 test_key: str = TEST_ORDER_KEY, impute_days: int = IMPUTED_TRANSIT_DAYS, sla_days: int = SLA_DAYS):
        self.spark = spark
        self.data_dir = data_dir
        self.test_key = test_key
        self.impute_days = impute_days
        self.sla_days = sla_days
        self._stage_dir = stage_dir or fresh_folder(spark, "etl-stage")
        self._staged: dict[str, DataFrame] = {}
        self.models: dict = {}
        self.lock = threading.RLock()

    @property
    def stage_dir(self) -> str:
        return self._stage_dir

    @cached_property
    def tasks(self) -> int:
        """Tasks that each step over the feeds needs at least."""
        return tasks_for_feeds(self.spark, self.data_dir)

    @cached_property
    def oms_raw(self) -> DataFrame:
        return read_oms(self.spark, self.data_dir)

    @cached_property
    def tms_raw(self) -> DataFrame:
        return read_tms(self.spark, self.data_dir)

    @cached_property
    def oms(self) -> DataFrame:
        return ingest_oms(self.oms_raw)

    @cached_property
    def orders(self) -> DataFrame:
        """Ingested sales rows without test records.

        The test key is not a missing-value token, so the exact-match filter
        can run on the raw column, where it reaches the Parquet scan.
        """
        return ingest_oms(exclude_test_records(self.oms_raw, "id_pedido_oms", self.test_key))

    @cached_property
    def tms(self) -> DataFrame:
        return ingest_tms(self.tms_raw)

    @cached_property
    def latest(self) -> DataFrame:
        return latest_reports(self.tms)

    @cached_property
    def bounds(self) -> dict:
        """Source-order and carrier-code ranges of the raw sales feed (one column scan)."""
        row = self.oms_raw.agg(
            F.min("src_seq"), F.max("src_seq"), F.min("id_transportadora"), F.max("id_transportadora")
        ).first()
        seq = (row[0] or 0, row[1] or 0)
        carrier = (row[2] or 0, row[3] or 0)
        return {"seq": seq, "carrier": carrier}

    def reconciled_lazy(self) -> DataFrame:
        return reconcile(self.orders, self.latest, self.test_key, self.impute_days, self.sla_days)

    @property
    def reconciled_detail(self) -> DataFrame:
        """Reconciled orders plus audit columns, written once and read back."""
        return self.stage_once("reconciled", self.reconciled_lazy)

    @cached_property
    def reconciled(self) -> DataFrame:
        return self.reconciled_detail.select(*RECONCILED_COLUMNS)

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.stage_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def stage_once(self, name: str, build) -> DataFrame:
        """Write ``build()`` under ``name`` the first time it is asked for; later calls read that table.

        Jobs of one application may run in several threads; the lock makes
        sure each table is written once.
        """
        with self.lock:
            if name not in self._staged:
                with at_least_tasks(self.spark, self.tasks):
                    self._staged[name] = self._stage(build(), name)
            return self._staged[name]

    @property
    def customers(self) -> DataFrame:
        return self.stage_once("dim_cliente", lambda: customer_dimension(
            self.reconciled, stage=lambda first: self._stage(first, "first_orders")))

    @property
    def carriers(self) -> DataFrame:
        return self.stage_once("dim_transportadora", lambda: carrier_dimension(self.reconciled, self.bounds["carrier"]))

    @property
    def fact_detail(self) -> DataFrame:
        """Facts plus the order's source position, carrier code and own destination region."""
        return self.stage_once("fato_pedidos", lambda: fact_orders(
            self.reconciled, self.customers, self.carriers,
            extra=("src_seq", "id_transportadora", F.col("regiao_destino").alias("regiao_pedido"))))

    @cached_property
    def facts(self) -> DataFrame:
        return self.fact_detail.select(*schemas.FACT_COLUMNS)

    @cached_property
    def region_names(self) -> DataFrame:
        return region_names(read_table(self.spark, self.data_dir, "state_regions"))

    @cached_property
    def base(self) -> DataFrame:
        """Reporting base: facts with customer region, region name, carrier name and month label."""
        return reporting_base_from(self.facts, self.customers, self.carriers, self.region_names)

    @property
    def audit(self) -> DataFrame:
        """Audit figures of this run, counted once."""
        return self.stage_once("etl_audit", lambda: audit_of(self))

    def publish(self, out_dir: str) -> dict[str, str]:
        """Write both dimensions, the facts and the run's audit figures under ``out_dir``, replacing earlier output.

        Each table is written whole with overwrite, so a rerun after a stop
        leaves the same tables and never doubles rows.
        """
        paths = {}
        for name, df in (("dim_cliente", self.customers), ("dim_transportadora", self.carriers),
                         ("fato_pedidos", self.facts), ("etl_audit", self.audit)):
            paths[name] = f"{out_dir.rstrip('/')}/{name}"
            df.write.mode("overwrite").parquet(paths[name])
        return paths


def tasks_for_feeds(spark: SparkSession, data_dir: str) -> int:
    """Tasks for steps over both feeds of ``data_dir``, in proportion to their size."""
    size = sum(stored_bytes(spark, table_path(data_dir, name)) for name in ("oms_orders", "tms_deliveries"))
    return -(-size // FEED_BYTES_PER_TASK)


def region_names(state_regions: DataFrame) -> DataFrame:
    """Region code to display name, one row per code, from the state-to-region table."""
    return state_regions.groupBy("regiao_destino").agg(F.min("regiao_nome").alias("regiao_nome"))


def reporting_base_from(facts: DataFrame, customers: DataFrame, carriers: DataFrame, names: DataFrame) -> DataFrame:
    """Star join for reporting.

    The region is the customer dimension's (the customer's first order), not
    necessarily the order's own; the carrier name is the carrier dimension's.
    """
    base = lookup(facts, customers, "sk_cliente", ["regiao_destino"])
    base = lookup(base, names, "regiao_destino", ["regiao_nome"])
    base = lookup(base, carriers, "sk_transportadora", ["razao_social"])
    return base.select(
        *schemas.FACT_COLUMNS, "regiao_destino", "regiao_nome", "razao_social", month_label("dt_compra").alias("mes"),
    )


_PIPELINES: dict = {}
_PIPELINES_LOCK = threading.Lock()


def input_fingerprint(spark: SparkSession, data_dir: str, tables=("oms_orders", "tms_deliveries", "state_regions")) -> tuple:
    """Size and modification time of each input table, as the file system reports them.

    Adding, replacing or rewriting a table changes its entry, so a pipeline
    cached for an older version of the inputs is never reused.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = []
    for name in tables:
        path = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            entries.append((name, None))
            continue
        summary = fs.getContentSummary(path)
        status = fs.getFileStatus(path)
        entries.append((name, summary.getLength(), summary.getFileCount(), status.getModificationTime()))
    return tuple(entries)


def pipeline(spark: SparkSession, data_dir: str) -> DeliveryPipeline:
    """The pipeline of ``data_dir`` for this Spark application.

    Jobs of one application that read the same, unchanged inputs share one
    pipeline, so the reconciled orders and the star schema are written once
    and every report reads them, as reports read a published star schema.
    """
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"))
    fingerprint = input_fingerprint(spark, data_dir)
    with _PIPELINES_LOCK:
        cached = _PIPELINES.get(key)
        if cached is not None and cached[0] == fingerprint:
            return cached[1]
        fresh = DeliveryPipeline(spark, data_dir)
        _PIPELINES[key] = (fingerprint, fresh)
        return fresh


# --- queries over a folder of tables -------------------------------------------------------------


def tms_latest_report_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracking feed deduplicated to the whole latest report per order key."""
    return latest_reports(ingest_tms(read_tms(spark, data_dir)))


def oms_without_test_records(spark: SparkSession, data_dir: str, test_key: str = TEST_ORDER_KEY) -> DataFrame:
    """Sales feed without the rows keyed exactly as test records."""
    raw = read_oms(spark, data_dir)
    return exclude_test_records(raw, "id_pedido_oms", test_key).select(
        "src_seq", "id_pedido_oms", "id_cliente", "regiao_destino", "id_transportadora", "dt_compra"
    )


def reconciled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sales orders with their latest report, imputed delivery date, lead time and late flag."""
    p = pipeline(spark, data_dir)
    return p.reconciled_lazy().select(*RECONCILED_COLUMNS)


def customer_dimension_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """dim_cliente: first-order attributes per customer, keys by first appearance."""
    return pipeline(spark, data_dir).customers


def carrier_dimension_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """dim_transportadora: one row per carrier code, keys by ascending code."""
    return pipeline(spark, data_dir).carriers


def star_schema_etl(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole ETL run: publish the star schema with its audit figures and return the fact table.

    ``out_dir`` defaults to a stable folder per input under the session's
    checkpoint folder, so a rerun replaces the earlier tables.
    """
    p = pipeline(spark, data_dir)
    out_dir = out_dir or dataset_folder(spark, data_dir, "star_schema")
    paths = p.publish(out_dir)
    return spark.read.parquet(paths["fato_pedidos"])


def reporting_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact with its customer's region, region name, carrier name and purchase month label."""
    return pipeline(spark, data_dir).base
