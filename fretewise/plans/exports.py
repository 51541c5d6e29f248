"""Publishing the star schema for interchange: headed UTF-8 CSV with a byte-order mark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fretewise.plans.etl import pipeline
from fretewise.schemas import DIM_CARRIER_TYPES, DIM_CUSTOMER_TYPES, FACT_TYPES
from fretewise.session import dataset_folder
from fretewise.sources.csv_io import csv_scan, csv_sink, first_line_has_bom

CSV_SCHEMAS = {
    "dim_cliente": DIM_CUSTOMER_TYPES,
    "dim_transportadora": DIM_CARRIER_TYPES,
    "fato_pedidos": FACT_TYPES,
}


def read_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one exported table back with its declared types."""
    schema = spark.createDataFrame([], CSV_SCHEMAS[table]).schema
    return csv_scan(spark, path, schema, tokens=())


def star_schema_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write dim_cliente, dim_transportadora and fato_pedidos as BOM-marked CSV, replacing earlier exports.

    Returns one row per table with the data rows read back from the export,
    its header line and whether it starts with the byte-order mark.
    """
    p = pipeline(spark, data_dir)
    out_dir = (out_dir or dataset_folder(spark, data_dir, "csv_export")).rstrip("/")
    tables = {"dim_cliente": p.customers, "dim_transportadora": p.carriers, "fato_pedidos": p.facts}
    frames = []
    for name, df in tables.items():
        path = csv_sink(df, f"{out_dir}/{name}")
        frames.append(read_export(spark, path, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(",".join(df.columns)).alias("header_line"),
            F.lit(first_line_has_bom(spark, path)).alias("has_bom"),
        ))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
