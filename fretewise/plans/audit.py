"""Audit figures of an ETL run, and the helpers that gather counts of several tables in one result."""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fretewise.config import TEST_ORDER_KEY
from fretewise.operators.quality import exclude_test_records

if TYPE_CHECKING:
    from fretewise.plans.etl import DeliveryPipeline


def metrics(df: DataFrame, **exprs) -> tuple[DataFrame, list[str]]:
    """One aggregate row turned into (metric, value) rows, with the metric names."""
    row = df.agg(*[e.cast("long").alias(k) for k, e in exprs.items()])
    stack = ", ".join(f"'{k}', {k}" for k in exprs)
    return row.selectExpr(f"stack({len(exprs)}, {stack}) AS (metric, value)"), list(exprs)


def in_one_row(parts: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    """Union (metric, value) rows and pivot them into one wide row.

    The metric names are listed for the pivot, so Spark does not run a
    separate job to discover them.
    """
    names = [n for _, part_names in parts for n in part_names]
    out = parts[0][0]
    for part, _ in parts[1:]:
        out = out.unionByName(part)
    return out.groupBy().pivot("metric", names).agg(F.first("value"))


def orphan_keys(keys: DataFrame, oms_raw: DataFrame, test_key: str = TEST_ORDER_KEY) -> DataFrame:
    """Distinct non-null report keys equal to no non-test sales order key (exact text)."""
    sales = exclude_test_records(oms_raw, "id_pedido_oms", test_key).select(F.col("id_pedido_oms").alias("_k"))
    distinct = keys.where(F.col("cod_pedido_entrega").isNotNull()).distinct()
    return distinct.join(sales, distinct["cod_pedido_entrega"] == sales["_k"], "left_anti")


def audit_of(p: DeliveryPipeline, test_key: str = TEST_ORDER_KEY) -> DataFrame:
    """(``metric``, ``value``) rows of one run: what was read, removed, unmatched, imputed and published."""
    rec = p.reconciled_detail
    one = F.lit(1)
    parts = [
        metrics(p.oms_raw, oms_rows=F.count(one),
                 test_rows=F.count_if(F.col("id_pedido_oms").eqNullSafe(F.lit(test_key)))),
        metrics(p.tms_raw, tms_rows=F.count(one)),
        metrics(p.latest, _groups=F.count(one), null_dates_before_join=F.count_if(F.col("dt_entrega_efetiva").isNull())),
        metrics(rec, null_dates_after_join=F.count_if(F.col("imputado") == 1),
                 null_dates_after_imputation=F.count_if(F.col("dt_entrega_efetiva").isNull()),
                 unmatched_orders=F.count_if(F.col("cod_pedido_entrega").isNull()), facts=F.count(one),
                 on_time=F.count_if(F.col("flg_atraso") == 0), late=F.count_if(F.col("flg_atraso") == 1)),
        metrics(orphan_keys(p.latest.select("cod_pedido_entrega"), p.oms_raw, test_key), orphan_reports=F.count(one)),
        metrics(p.customers, customers=F.count(one)),
        metrics(p.carriers, carriers=F.count(one)),
    ]
    wide = in_one_row(parts).withColumn("tms_removed", F.col("tms_rows") - F.col("_groups"))
    names = ["oms_rows", "test_rows", "tms_rows", "tms_removed", "null_dates_before_join", "null_dates_after_join",
             "null_dates_after_imputation", "orphan_reports", "unmatched_orders", "customers", "carriers", "facts",
             "on_time", "late"]
    stack = ", ".join(f"'{k}', `{k}`" for k in names)
    return wide.selectExpr(f"stack({len(names)}, {stack}) AS (metric, value)")
