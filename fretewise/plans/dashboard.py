"""The dashboard document: one row holding every chart's data, and its JSON export.

Sections are one-row aggregates over small, already aggregated inputs.  They
are stacked with ``unionByName`` and folded into a single row with
``first(ignorenulls)``, so no section is joined to another.  Ordered lists
carry their position inside each struct and are sorted after collection,
since ``collect_list`` keeps no order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fretewise.plans.etl import pipeline
from fretewise.plans.reports import (
    REGION_ORDER,
    dense_matrix_of,
    headline_kpis_of,
    late_by_carrier_of,
    lead_time_matrix_of,
    monthly_rate_of,
    status_counts_of,
)
from fretewise.session import dataset_folder

FEATURE_TYPE = "array<struct<label:string,value:bigint>>"


def _ordered(df: DataFrame, fields: list[str], name: str) -> DataFrame:
    """Collect a small ranked result into an array of structs in ``position`` order."""
    items = F.sort_array(F.collect_list(F.struct("position", *fields)))
    return df.agg(F.transform(items, lambda x: F.struct(*[x[f].alias(f) for f in fields])).alias(name))


def payload_of(facts: DataFrame, base: DataFrame, late_f1: float | None = None,
               importances: DataFrame | None = None, regions: list[str] = REGION_ORDER) -> DataFrame:
    """Build the dashboard row.

    Without a model, ``f1Score`` is null and ``features`` empty; with one,
    ``late_f1`` is its late-class F1 and ``importances`` (feature, percent,
    position) fills ``features`` as whole percentages.
    """
    k = headline_kpis_of(facts)
    kpis = k.select(F.struct(
        F.col("lead_time").alias("leadTime"), F.col("breach_pct").alias("slaRate"),
        F.col("cost_per_order").alias("costPerOrder"), F.lit(late_f1).cast("double").alias("f1Score"),
        F.col("avg_queue").alias("avgQueue"),
    ).alias("kpis"))
    dense = dense_matrix_of(lead_time_matrix_of(base, regions), regions)
    rows = F.sort_array(F.collect_list(F.struct("position", "razao_social", F.array(*regions).alias("cells"))))
    matrix = dense.agg(rows.alias("_m")).select(
        F.transform("_m", lambda x: x["razao_social"]).alias("carriers"),
        F.transform("_m", lambda x: x["cells"]).alias("matrix"),
    )
    status = _ordered(status_counts_of(facts), ["label", "value", "color"], "status")
    delays = _ordered(late_by_carrier_of(base), ["label", "value"], "delayByCarrier")
    monthly = _ordered(monthly_rate_of(base), ["label", "value"], "monthlySla")
    if importances is not None:
        feats = _ordered(importances.select("position", F.col("feature").alias("label"),
                                            F.col("percent").alias("value")), ["label", "value"], "features")
    else:
        feats = facts.sparkSession.range(1).select(F.expr(f"CAST(array() AS {FEATURE_TYPE})").alias("features"))
    sections = [kpis, matrix, status, delays, monthly, feats]
    stacked = sections[0]
    for s in sections[1:]:
        stacked = stacked.unionByName(s, allowMissingColumns=True)
    names = ["kpis", "carriers", "matrix", "status", "delayByCarrier", "monthlySla", "features"]
    folded = stacked.agg(*[F.first(n, ignorenulls=True).alias(n) for n in names])
    return folded.select(
        "kpis", "carriers", F.array(*[F.lit(r) for r in regions]).alias("regions"), "matrix", "status",
        "delayByCarrier", "monthlySla", "features",
    )


def write_json_document(payload: DataFrame, path: str) -> str:
    """Write the one-row payload as one indented UTF-8 JSON document (accents unescaped, nulls kept)."""
    text = payload.select(F.to_json(F.struct("*"), {"pretty": "true", "ignoreNullFields": "false"}).alias("value"))
    text.coalesce(1).write.mode("overwrite").text(path)
    return path


def dashboard_payload(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dashboard document with no model supplied; also written as JSON under ``out_dir``."""
    p = pipeline(spark, data_dir)
    payload = p.stage_once("dashboard_payload", lambda: payload_of(p.facts, p.base))
    write_json_document(payload, out_dir or dataset_folder(spark, data_dir, "dashboard_json"))
    return payload
