"""Readers of the raw feeds and their ingest step.

Tables live in a folder as ``<name>.parquet``.  They are read under declared
schemas; the ingest turns missing-value tokens into nulls and date text into
dates, and never drops a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fretewise import schemas
from fretewise.functions.columns import null_if_missing, parse_date

OMS_TEXT_COLUMNS = ("id_pedido_oms", "id_cliente", "nome_cliente", "cidade", "estado", "dt_compra")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Read one table of ``data_dir`` under its declared schema.

    A table stored in fewer scan splits than the cluster has task slots (a
    single large row group, say) is spread round-robin over all slots, so
    the cleaning and partial aggregation after the scan run in parallel.
    A table that already scans in enough splits is left as it is.
    """
    df = spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))
    slots = spark.sparkContext.defaultParallelism
    if spread and df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_oms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "oms_orders")


def read_tms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tms_deliveries")


def ingest_oms(raw: DataFrame, day_first: bool = False) -> DataFrame:
    """Sales feed with token cells nulled and ``dt_compra`` parsed to a date.

    Text that is not a missing-value token is kept byte for byte; a purchase
    date that is not a valid yyyy-mm-dd calendar date (or, with ``day_first``,
    dd/mm/yyyy) becomes null.
    """
    cleaned = {c: null_if_missing(c) for c in OMS_TEXT_COLUMNS}
    cleaned["dt_compra"] = parse_date(null_if_missing("dt_compra"), day_first)
    return raw.withColumns(cleaned)


def ingest_tms(raw: DataFrame, day_first: bool = False) -> DataFrame:
    """Tracking feed with token cells nulled and the delivery date parsed.

    ``delivered_text`` keeps the delivery text exactly as sent, so a report
    with an unreadable date can still be told apart from a blank one.
    """
    return raw.select(
        null_if_missing("cod_pedido_entrega").alias("cod_pedido_entrega"),
        null_if_missing("razao_social").alias("razao_social"),
        parse_date("dt_entrega_efetiva", day_first).alias("dt_entrega_efetiva"),
        F.col("dt_entrega_efetiva").alias("delivered_text"),
        "vlr_custo_frete_real",
        "received_at",
    )


def feed_ingest_oms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales feed after ingest: every row, declared types, nulls for tokens."""
    return ingest_oms(read_oms(spark, data_dir))


def feed_ingest_tms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tracking feed after ingest: every row, copies included."""
    return ingest_tms(read_tms(spark, data_dir))
