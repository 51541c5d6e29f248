"""Data-quality checks, audits and feed diagnostics.

Checks that look at a key which can be hot (the monitoring probe sends a
tenth of all reports under one key) aggregate per key first, with map-side
combining, and only then join the one-row-per-key result.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fretewise.config import MISSING_TOKENS, ORDER_KEY_DIGITS, ORDER_KEY_PREFIX, SEED, TEST_ORDER_KEY
from fretewise.functions.columns import (
    format_business_key,
    normalize_text,
    null_if_missing,
    order_number,
    parse_iso_date,
    seeded_md5,
    strip_white_space,
)
from fretewise.operators.faults import inject_duplicates, inject_nulls
from fretewise.operators.joins import fits_broadcast
from fretewise.operators.keys import default_buckets, hex_bucket, range_bucket, surrogate_key
from fretewise.operators.quality import exclude_test_records, null_counts
from fretewise.operators.sequences import change_segments
from fretewise.plans.audit import in_one_row, metrics
from fretewise.plans.etl import RECONCILED_COLUMNS, pipeline
from fretewise.sources.feeds import read_oms, read_table, read_tms, table_path


def etl_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, removed, unmatched and imputed, dimension and fact sizes, and the late split."""
    return pipeline(spark, data_dir).audit


def feed_quality_checks(spark: SparkSession, data_dir: str, test_key: str = TEST_ORDER_KEY) -> DataFrame:
    """Rows failing each cleaning check of both feeds, every (feed, check) present even at 0."""
    p = pipeline(spark, data_dir)
    one = F.lit(1)
    oms_raw, tms_raw = p.oms_raw, p.tms_raw
    parsed_oms = parse_iso_date(null_if_missing("dt_compra"))
    per_order = exclude_test_records(oms_raw, "id_pedido_oms", test_key).groupBy("id_pedido_oms").agg(F.count(one).alias("n"))
    copies = tms_raw.groupBy(*tms_raw.columns).agg(F.count(one).alias("n"))
    by_key = tms_raw.groupBy("cod_pedido_entrega").agg(F.count(one).alias("n"))
    sales = exclude_test_records(oms_raw, "id_pedido_oms", test_key).select(F.col("id_pedido_oms").alias("_k"))
    orphans = by_key.join(sales, by_key["cod_pedido_entrega"] == sales["_k"], "left_anti")
    wide = in_one_row([
        metrics(oms_raw, oms_rows=F.count(one),
                 oms_test_record=F.count_if(F.col("id_pedido_oms").eqNullSafe(F.lit(test_key))),
                 oms_bad_date=F.count_if(parsed_oms.isNull() & F.col("dt_compra").isNotNull()),
                 oms_missing_date=F.count_if(F.col("dt_compra").isNull())),
        metrics(per_order, oms_repeated_order=F.coalesce(F.sum(F.col("n") - 1), F.lit(0))),
        metrics(tms_raw, tms_rows=F.count(one),
                 tms_bad_date=F.count_if(parse_iso_date("dt_entrega_efetiva").isNull()
                                         & F.col("dt_entrega_efetiva").isNotNull()),
                 tms_missing_date=F.count_if(F.col("dt_entrega_efetiva").isNull())),
        metrics(copies, tms_exact_copy=F.coalesce(F.sum(F.col("n") - 1), F.lit(0))),
        metrics(by_key, tms_groups=F.count(one)),
        metrics(orphans, tms_orphan=F.coalesce(F.sum("n"), F.lit(0))),
    ])
    checks = [("oms", "test_record"), ("oms", "repeated_order"), ("oms", "bad_date"), ("oms", "missing_date"),
              ("tms", "exact_copy"), ("tms", "superseded"), ("tms", "bad_date"), ("tms", "missing_date"),
              ("tms", "orphan")]
    wide = wide.withColumn("tms_superseded", F.col("tms_rows") - F.col("tms_groups"))
    stack = ", ".join(f"'{f}', '{c}', `{f}_{c}`, `{f}_rows`" for f, c in checks)
    return wide.selectExpr(f"stack({len(checks)}, {stack}) AS (feed, check_name, failing_rows, rows_checked)")


def feed_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and column names of each raw feed as stored."""
    frames = []
    for name in ("oms_orders", "tms_deliveries"):
        stored = spark.read.parquet(table_path(data_dir, name))
        cols = stored.columns
        frames.append(stored.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(cols)).alias("column_count"),
            F.array(*[F.lit(c) for c in cols]).alias("column_names"),
        ))
    return frames[0].unionByName(frames[1])


def null_counts_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count per column at each cleaning stage: raw feeds, latest reports, joined, imputed."""
    p = pipeline(spark, data_dir)
    rec = p.reconciled_detail
    joined = rec.select(*[F.col("report_date").alias(c) if c == "dt_entrega_efetiva" else F.col(c) for c in RECONCILED_COLUMNS])
    stages = [
        null_counts(p.oms, "oms_raw"),
        null_counts(p.tms, "tms_raw"),
        null_counts(p.latest, "tms_latest"),
        null_counts(joined, "joined"),
        null_counts(rec.select(*RECONCILED_COLUMNS), "imputed"),
    ]
    out = stages[0]
    for s in stages[1:]:
        out = out.unionByName(s)
    return out


def state_region_check(spark: SparkSession, data_dir: str, test_key: str = TEST_ORDER_KEY) -> DataFrame:
    """Map each order's state to its region; flag mismatched and unmapped states."""
    orders = exclude_test_records(read_oms(spark, data_dir), "id_pedido_oms", test_key)
    states = read_table(spark, data_dir, "state_regions").select(
        F.col("estado").alias("_state"), F.col("regiao_destino").alias("mapped_region")
    )
    states = F.broadcast(states) if fits_broadcast(states, 100_000) else states
    keyed = orders.select("src_seq", "estado", F.upper(strip_white_space("estado")).alias("state_key"), "regiao_destino")
    joined = keyed.join(states, keyed["state_key"] == states["_state"], "left")
    status = (F.when(F.col("mapped_region").isNull(), "unmapped")
              .when(F.col("mapped_region") != F.col("regiao_destino"), "mismatch").otherwise("ok"))
    return joined.select("src_seq", "estado", "state_key", "regiao_destino", "mapped_region", status.alias("status"))


def order_key_format_check(spark: SparkSession, data_dir: str, prefix: str = ORDER_KEY_PREFIX,
                           digits: int = ORDER_KEY_DIGITS) -> DataFrame:
    """Every distinct order key of both feeds with its number, canonical form and where it occurs."""
    oms = read_oms(spark, data_dir).select(F.col("id_pedido_oms").alias("order_key"), F.lit(1).alias("o"), F.lit(0).alias("t"))
    tms = read_tms(spark, data_dir).select(F.col("cod_pedido_entrega").alias("order_key"), F.lit(0).alias("o"), F.lit(1).alias("t"))
    keys = oms.unionByName(tms).where(F.col("order_key").isNotNull()).groupBy("order_key").agg(
        (F.max("o") == 1).alias("in_oms"), (F.max("t") == 1).alias("in_tms")
    )
    number = order_number("order_key", prefix)
    canonical = format_business_key("order_number", prefix, digits)
    return keys.withColumn("order_number", number).withColumn("canonical", F.when(F.col("order_number").isNotNull(), canonical)).select(
        "order_key", "order_number", "canonical",
        F.coalesce(F.col("order_key") == F.col("canonical"), F.lit(False)).alias("is_canonical"), "in_oms", "in_tms",
    )


def orphan_delivery_reports(spark: SparkSession, data_dir: str, test_key: str = TEST_ORDER_KEY) -> DataFrame:
    """Per report key unknown to the sales feed: reports, first and last arrival, carrier names."""
    tms = read_tms(spark, data_dir)
    per_key = tms.groupBy("cod_pedido_entrega").agg(
        F.count(F.lit(1)).alias("reports"), F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"), F.count_distinct("razao_social").alias("carriers"),
    )
    sales = exclude_test_records(read_oms(spark, data_dir), "id_pedido_oms", test_key).select(F.col("id_pedido_oms").alias("_k"))
    return per_key.where(F.col("cod_pedido_entrega").isNotNull()).join(
        sales, per_key["cod_pedido_entrega"] == sales["_k"], "left_anti"
    )


def conflicting_delivery_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose reports disagree on date or cost, with the values the ETL keeps."""
    p = pipeline(spark, data_dir)
    per_key = p.tms.groupBy("cod_pedido_entrega").agg(
        F.count_distinct("dt_entrega_efetiva").alias("dates"), F.count_distinct("vlr_custo_frete_real").alias("costs")
    ).where((F.col("dates") >= 2) | (F.col("costs") >= 2))
    kept = p.latest.select(F.col("cod_pedido_entrega").alias("_k"), F.col("dt_entrega_efetiva").alias("kept_date"),
                           F.col("vlr_custo_frete_real").alias("kept_cost"))
    joined = per_key.join(kept, per_key["cod_pedido_entrega"].eqNullSafe(kept["_k"]), "left")
    return p.stage_once("conflicting_reports", lambda: joined.select("cod_pedido_entrega", "dates", "costs", "kept_date", "kept_cost"))


def repeated_order_rows(spark: SparkSession, data_dir: str, test_key: str = TEST_ORDER_KEY) -> DataFrame:
    """Sales orders sent more than once: copies, first and last position, whether copies agree."""
    orders = exclude_test_records(read_oms(spark, data_dir), "id_pedido_oms", test_key)
    others = F.struct(*[F.col(c) for c in orders.columns if c not in ("src_seq", "ingested_at")])
    per_key = orders.groupBy("id_pedido_oms").agg(
        F.count(F.lit(1)).alias("copies"), F.min("src_seq").alias("first_seq"), F.max("src_seq").alias("last_seq"),
        F.min(others).alias("_lo"), F.max(others).alias("_hi"),
    )
    return per_key.where(F.col("copies") > 1).select(
        "id_pedido_oms", "copies", "first_seq", "last_seq", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")
    )


def carrier_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier names as sent, grouped by normalised form (trimmed, spaces collapsed, lower-cased)."""
    tms = read_tms(spark, data_dir).where(F.col("razao_social").isNotNull())
    names = tms.groupBy("razao_social").agg(F.count(F.lit(1)).alias("reports"))
    names = names.withColumn("normalized", normalize_text("razao_social"))
    return names.select(
        "razao_social", "normalized", "reports", F.count(F.lit(1)).over(Window.partitionBy("normalized")).alias("variants")
    )


def report_arrival_latency(spark: SparkSession, data_dir: str, threshold_days: int = 7) -> DataFrame:
    """Days from delivery to report arrival per carrier name: mean, count beyond a week, maximum."""
    tms = pipeline(spark, data_dir).tms.where(F.col("dt_entrega_efetiva").isNotNull() & F.col("razao_social").isNotNull())
    latency = F.datediff(F.to_date("received_at"), F.col("dt_entrega_efetiva"))
    return tms.withColumn("_lat", latency).groupBy("razao_social").agg(
        F.count(F.lit(1)).alias("reports"), F.avg("_lat").alias("mean_latency"),
        F.count_if(F.col("_lat") > threshold_days).alias("over_7_days"), F.max("_lat").cast("int").alias("max_latency"),
    )


def orders_missing_delivery_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciled orders with no usable delivery date before imputation, and why."""
    rec = pipeline(spark, data_dir).reconciled_detail.where(F.col("imputado") == 1)
    reason = (F.when(F.col("cod_pedido_entrega").isNull(), "no_report")
              .when(F.col("delivered_text").isNull() | F.col("delivered_text").isin(*MISSING_TOKENS), "blank_date")
              .otherwise("unreadable_date"))
    return rec.select("src_seq", "id_pedido_oms", reason.alias("reason"), "delivered_text", "dt_compra",
                      F.col("dt_entrega_efetiva").alias("imputed_date"))


def customer_address_history(spark: SparkSession, data_dir: str, test_key: str = TEST_ORDER_KEY) -> DataFrame:
    """One validity interval per destination-address change of each customer, in source order."""
    p = pipeline(spark, data_dir)
    orders = exclude_test_records(p.oms_raw, "id_pedido_oms", test_key)

    def history() -> DataFrame:
        chunk = range_bucket("src_seq", *p.bounds["seq"], default_buckets(orders))
        return change_segments(orders, "id_cliente", "src_seq", ["cidade", "estado", "regiao_destino"], chunk)

    return p.stage_once("address_history-" + hashlib.sha1(test_key.encode()).hexdigest()[:12], history)


def seeded_order_shuffle(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Repeatable permutation of the sales feed, numbered 1..N by seeded MD5."""
    oms = read_oms(spark, data_dir).select("src_seq", "id_pedido_oms").withColumn("shuffle_key", seeded_md5(seed, "src_seq"))
    buckets = default_buckets(oms)
    return surrogate_key(oms, "position", [F.col("shuffle_key"), F.col("src_seq")], hex_bucket("shuffle_key", buckets))


def inject_duplicate_reports(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = SEED) -> DataFrame:
    """The tracking feed plus one extra copy of ``n`` seeded distinct reports."""
    return inject_duplicates(read_tms(spark, data_dir), n, seed)


def inject_null_purchase_dates(spark: SparkSession, data_dir: str, n: int = 2, seed: int = SEED) -> DataFrame:
    """The sales feed with the purchase date blanked in exactly ``n`` seeded rows."""
    oms = read_oms(spark, data_dir).select("src_seq", "dt_compra")
    return inject_nulls(oms, "src_seq", "dt_compra", n, seed).select("src_seq", "dt_compra", "hit")
