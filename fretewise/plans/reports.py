"""Delivery KPIs and dashboard reports.

Every report is one aggregation over the fact table, the reporting base or
the reconciled orders, so Spark computes partial aggregates map-side and
shuffles only one row per group and task.  Orderings that the dashboard
needs are carried as a ``position`` column computed over the (small)
aggregated result, never over order-level rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fretewise.config import REGION_NAMES, SLA_DAYS, STATUS_COLORS, STATUS_LABELS
from fretewise.functions.columns import billing_weekday, freight_gap, late_flag, lead_time_days, month_label, normalize_text, percent_of_flags, round_half_even
from fretewise.operators.joins import fits_broadcast, lookup
from fretewise.operators.quality import impute_delivery_date
from fretewise.operators.sequences import longest_runs
from fretewise.plans.etl import REPORT_ORDER, pipeline
from fretewise.plans.incremental import order_state_upsert
from fretewise.sources.feeds import read_table

REGION_ORDER = list(REGION_NAMES.values())


def _reconciled(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline(spark, data_dir).reconciled


def _gap_both() -> Column:
    return F.col("vlr_custo_frete_real").isNotNull() & F.col("vlr_frete_pago").isNotNull()


def kpi_columns(with_cost_orders: bool = True) -> list[Column]:
    """The headline KPI aggregates, rounded as the dashboard shows them (ties to even)."""
    gap = F.when(_gap_both(), freight_gap("vlr_custo_frete_real", "vlr_frete_pago"))
    cols = [
        F.count(F.lit(1)).alias("orders"),
        round_half_even(F.avg("lead_time_dias"), 1).alias("lead_time"),
        percent_of_flags("flg_atraso").alias("breach_pct"),
        F.bround(F.try_divide(F.sum(gap), F.count(gap)), 2).cast("double").alias("cost_per_order"),
        F.count(gap).alias("cost_orders"),
        round_half_even(F.avg("volume_fila_estoque"), 0).cast("long").alias("avg_queue"),
    ]
    return cols if with_cost_orders else cols[:4] + cols[5:]


def headline_kpis_of(facts: DataFrame) -> DataFrame:
    """Mean lead time, breach rate, cost per order and mean queue over ``facts`` (one row)."""
    return facts.agg(*kpi_columns())


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four headline KPIs over all facts of the star schema."""
    return headline_kpis_of(pipeline(spark, data_dir).facts)


def kpis_filtered(base: DataFrame, carriers: list[str] | None = None, regions: list[str] | None = None) -> DataFrame:
    """Headline KPIs of the reporting base under the dashboard's carrier and region filters (None = all)."""
    rows = base
    if carriers is not None:
        rows = rows.where(F.col("razao_social").isin(carriers))
    if regions is not None:
        rows = rows.where(F.col("regiao_nome").isin(regions))
    return rows.agg(*kpi_columns())


def status_counts_of(facts: DataFrame) -> DataFrame:
    """Exactly two rows, on time then late, even when a count is 0."""
    counts = facts.agg(
        F.count_if(F.col("flg_atraso") == 0).alias("c0"), F.count_if(F.col("flg_atraso") == 1).alias("c1")
    )
    return counts.selectExpr(
        f"stack(2, 1, '{STATUS_LABELS[0]}', c0, '{STATUS_COLORS[0]}', 2, '{STATUS_LABELS[1]}', c1, "
        f"'{STATUS_COLORS[1]}') AS (position, label, value, color)"
    ).select(F.col("position").cast("int"), "label", F.col("value").cast("long"), "color")


def delivery_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time versus late fact counts for the status chart."""
    return status_counts_of(pipeline(spark, data_dir).facts)


def _ranked(df: DataFrame, *order: Column) -> DataFrame:
    """Position 1..n over an already aggregated (small) result."""
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def late_by_carrier_of(base: DataFrame) -> DataFrame:
    late = base.where((F.col("flg_atraso") == 1) & F.col("razao_social").isNotNull())
    counts = late.groupBy(F.col("razao_social").alias("label")).agg(F.count(F.lit(1)).alias("value"))
    return _ranked(counts, F.desc("value"), F.asc("label")).select("position", "label", "value")


def late_orders_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late orders per carrier name, most first; carriers with none are absent."""
    return late_by_carrier_of(pipeline(spark, data_dir).base)


def monthly_rate_of(base: DataFrame) -> DataFrame:
    months = base.where(F.col("mes").isNotNull()).groupBy(F.col("mes").alias("label")).agg(
        percent_of_flags("flg_atraso").alias("value"), F.min("sk_pedido").alias("_first")
    )
    return _ranked(months, F.asc("_first")).select("position", "label", "value")


def monthly_breach_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breach percentage per month name, years merged, in order of first appearance."""
    return monthly_rate_of(pipeline(spark, data_dir).base)


def monthly_breach_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chronological breach series per calendar year and month of purchase."""
    facts = pipeline(spark, data_dir).facts.where(F.col("dt_compra").isNotNull())
    return facts.groupBy(F.year("dt_compra").alias("year"), F.month("dt_compra").alias("month")).agg(
        F.min(month_label("dt_compra")).alias("label"),
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("flg_atraso") == 1).alias("late"),
        percent_of_flags("flg_atraso").alias("value"),
    ).select("year", "month", "label", "orders", "late", "value")


def lead_time_matrix_of(base: DataFrame, regions: list[str] = REGION_ORDER) -> DataFrame:
    """Mean lead time per carrier (rows) and region (columns), unrounded; null for empty cells."""
    carriers = base.where(F.col("razao_social").isNotNull())
    matrix = carriers.groupBy("razao_social").pivot("regiao_nome", regions).agg(F.avg("lead_time_dias"))
    return _ranked(matrix, F.asc("razao_social")).select("position", "razao_social", *regions)


def lead_time_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier-by-region mean lead time matrix."""
    return lead_time_matrix_of(pipeline(spark, data_dir).base)


def dense_matrix_of(matrix: DataFrame, regions: list[str] = REGION_ORDER, fill: float = 0.0) -> DataFrame:
    """Every region column present, rounded to 1 decimal (ties to even), empty cells as ``fill``."""
    cells = [F.coalesce(round_half_even(F.col(r), 1), F.lit(fill)).alias(r) for r in regions]
    return matrix.select("position", "razao_social", *cells)


def lead_time_matrix_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard form of the lead-time matrix."""
    return dense_matrix_of(lead_time_matrix_of(pipeline(spark, data_dir).base))


def carrier_region_breach_hotspots(spark: SparkSession, data_dir: str, sla_days: int = SLA_DAYS) -> DataFrame:
    """Carrier-region cells whose mean lead time exceeds the SLA."""
    base = pipeline(spark, data_dir).base
    cells = base.where(F.col("razao_social").isNotNull() & F.col("regiao_nome").isNotNull())
    agg = cells.groupBy("razao_social", "regiao_nome").agg(
        F.avg("lead_time_dias").alias("mean_lead_time"),
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("flg_atraso") == 1).alias("late"),
    )
    return agg.where(F.col("mean_lead_time") > F.lit(sla_days))


def daily_queue_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean picking queue per purchase day and carrier name."""
    base = pipeline(spark, data_dir).base
    rows = base.where(F.col("dt_compra").isNotNull() & F.col("razao_social").isNotNull())
    return rows.groupBy("dt_compra", "razao_social").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("volume_fila_estoque").alias("avg_queue")
    )


def freight_gap_of(df: DataFrame, by: str) -> DataFrame:
    gap = F.when(_gap_both(), freight_gap("vlr_custo_frete_real", "vlr_frete_pago"))
    agg = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("orders"), F.count(gap).alias("cost_orders"), F.sum(gap).alias("total_gap")
    )
    return agg.select(
        by, "orders", "cost_orders", F.col("total_gap").cast("decimal(22,2)").alias("total_gap"),
        F.bround(F.try_divide(F.col("total_gap"), F.col("cost_orders")), 2).cast("double").alias("cost_per_order"),
    )


def freight_gap_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistics cost per order by carrier name: subsidy (positive) or margin (negative)."""
    base = pipeline(spark, data_dir).base
    return freight_gap_of(base.where(F.col("razao_social").isNotNull()), "razao_social")


def kpi_slices_carrier_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPIs for every carrier/region filter combination, 'ALL' marking an open filter.

    One ``cube`` computes all slices in a single aggregation; ``grouping``
    tells an open filter apart from a null name, which is its own slice.
    """
    base = pipeline(spark, data_dir).base
    agg = base.cube("razao_social", "regiao_nome").agg(
        *kpi_columns(with_cost_orders=False), F.grouping("razao_social").alias("_gc"), F.grouping("regiao_nome").alias("_gr")
    )
    return agg.select(
        F.when(F.col("_gc") == 1, F.lit("ALL")).otherwise(F.col("razao_social")).alias("carrier"),
        F.when(F.col("_gr") == 1, F.lit("ALL")).otherwise(F.col("regiao_nome")).alias("region"),
        "orders", "lead_time", "breach_pct", "cost_per_order", "avg_queue",
    )


def kpi_values_of(facts: DataFrame, late_f1: Column | float | None = None) -> DataFrame:
    """Unrounded KPI values in long form: (kpi, value)."""
    f1 = late_f1 if isinstance(late_f1, Column) else F.lit(late_f1).cast("double")
    row = facts.agg(
        F.avg("lead_time_dias").cast("double").alias("lt"), (F.avg("flg_atraso") * 100).cast("double").alias("br")
    ).withColumn("f1", f1)
    return row.selectExpr("stack(3, 'lead_time_days', lt, 'sla_breach_pct', br, 'late_class_f1', f1) AS (kpi, value)")


def check_targets(values: DataFrame, goals: DataFrame) -> DataFrame:
    """Compare KPI values with their goals: met is null when the value is."""
    goals_side = F.broadcast(goals) if fits_broadcast(goals, 10_000) else goals
    joined = goals_side.join(values, "kpi", "left")
    cmp = F.col("comparison")
    v, g = F.col("value"), F.col("goal")
    met = (F.when(cmp == "<=", v <= g).when(cmp == "<", v < g).when(cmp == ">=", v >= g)
           .when(cmp == ">", v > g).when(cmp == "=", v == g))
    return joined.select("kpi", "value", "comparison", "goal", F.when(v.isNotNull(), met).alias("met"))


def kpi_target_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead time, breach rate and late-class F1 against the goals table (no model: F1 null)."""
    facts = pipeline(spark, data_dir).facts
    return check_targets(kpi_values_of(facts), read_table(spark, data_dir, "kpi_goals"))


def _profile(df: DataFrame, *keys: str | Column) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("flg_atraso") == 1).alias("late"),
        (F.count_if(F.col("flg_atraso") == 1) * 100.0 / F.count(F.lit(1))).cast("double").alias("breach_pct"),
        F.avg("lead_time_dias").alias("mean_lead_time"),
    )


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, lateness, lead time, imputations, freight gap and queue per carrier code."""
    rec = _reconciled(spark, data_dir)
    gap = F.when(_gap_both(), freight_gap("vlr_custo_frete_real", "vlr_frete_pago"))
    agg = rec.groupBy("id_transportadora").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("flg_atraso") == 1).alias("late"),
        F.avg("lead_time_dias").alias("mean_lead_time"),
        F.count_if(F.col("imputado") == 1).alias("imputed"),
        F.try_divide(F.sum(gap), F.count(gap)).cast("double").alias("mean_gap"),
        F.avg("volume_fila_estoque").alias("avg_queue"),
    )
    return agg.select(
        "id_transportadora", "orders", "late", (F.col("late") * 100.0 / F.col("orders")).cast("double").alias("breach_pct"),
        "mean_lead_time", "imputed", "mean_gap", "avg_queue",
    )


def weekday_breach_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breach rate and lead time by billing weekday and carrier code."""
    return _profile(_reconciled(spark, data_dir), "dia_semana_faturamento", "id_transportadora").select(
        "dia_semana_faturamento", "id_transportadora", "orders", "late", "breach_pct", "mean_lead_time"
    )


def queue_band_breach_rate(spark: SparkSession, data_dir: str, width: int = 100) -> DataFrame:
    """Breach rate and lead time per warehouse-queue band."""
    rec = _reconciled(spark, data_dir)
    band = (F.floor(F.col("volume_fila_estoque") / width) * width).cast("int").alias("band")
    return _profile(rec, band).select("band", "orders", "late", "breach_pct", "mean_lead_time")


def imputation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs over all orders versus orders that had a real delivery date."""
    rec = _reconciled(spark, data_dir)
    rep = F.col("imputado") == 0
    agg = rec.agg(
        F.count(F.lit(1)).alias("o_all"), F.count_if(F.col("imputado") == 1).alias("i_all"),
        F.avg("lead_time_dias").alias("l_all"), (F.avg("flg_atraso") * 100).cast("double").alias("b_all"),
        F.count_if(rep).alias("o_rep"), F.avg(F.when(rep, F.col("lead_time_dias"))).alias("l_rep"),
        (F.avg(F.when(rep, F.col("flg_atraso"))) * 100).cast("double").alias("b_rep"),
    )
    return agg.selectExpr(
        "stack(2, 'all', o_all, i_all, l_all, b_all, 'reported', o_rep, CAST(0 AS BIGINT), l_rep, b_rep) "
        "AS (scope, orders, imputed, mean_lead_time, breach_pct)"
    )


def order_delivery_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-order lead time, late flag, weekday, month label and freight gap."""
    rec = _reconciled(spark, data_dir)
    return rec.select(
        "src_seq", "id_pedido_oms", "lead_time_dias", "flg_atraso",
        billing_weekday("dt_compra").alias("weekday"), month_label("dt_compra").alias("mes"),
        freight_gap("vlr_custo_frete_real", "vlr_frete_pago").cast("decimal(13,2)").alias("freight_gap"),
    )


def late_order_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that breached the SLA, with carrier name, destination region and lead time."""
    base = pipeline(spark, data_dir).base
    return base.where(F.col("flg_atraso") == 1).select(
        "sk_pedido", "id_pedido_oms", "razao_social", "regiao_nome", "dt_compra", "dt_entrega_efetiva", "lead_time_dias"
    )


def late_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each late-flag class in the model input, most frequent first."""
    facts = pipeline(spark, data_dir).facts
    counts = facts.groupBy("flg_atraso").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    ranked = _ranked(counts.withColumn("share", F.col("count") / total), F.desc("count"), F.asc("flg_atraso"))
    labels = F.when(F.col("flg_atraso") == 0, STATUS_LABELS[0]).when(F.col("flg_atraso") == 1, STATUS_LABELS[1])
    return ranked.select("position", "flg_atraso", labels.alias("label_name"), "count", "share")


def customer_region_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders shipped to a region other than their customer's first-order region."""
    p = pipeline(spark, data_dir)
    dim = p.customers.select("id_cliente", F.col("regiao_destino").alias("reported_region"))
    joined = lookup(p.reconciled, dim, "id_cliente", ["reported_region"])
    return joined.where(F.col("regiao_destino") != F.col("reported_region")).select(
        "src_seq", "id_pedido_oms", "id_cliente", F.col("regiao_destino").alias("order_region"),
        "reported_region", "flg_atraso",
    )


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 95th lead-time percentiles per carrier name and region."""
    base = pipeline(spark, data_dir).base
    rows = base.where(
        F.col("razao_social").isNotNull() & F.col("regiao_nome").isNotNull() & F.col("lead_time_dias").isNotNull()
    )
    agg = rows.groupBy("razao_social", "regiao_nome").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("lead_time_dias", [0.5, 0.9, 0.95], accuracy).alias("_q"),
    )
    return agg.select(
        "razao_social", "regiao_nome", "orders",
        *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p95"])],
    )


def median_transit_by_carrier(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median reported transit days per carrier code (reported deliveries only)."""
    rec = _reconciled(spark, data_dir)
    rows = rec.where((F.col("imputado") == 0) & F.col("lead_time_dias").isNotNull())
    return rows.groupBy("id_transportadora").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("lead_time_dias", 0.5, accuracy).cast("int").alias("median_days"),
    )


def approx_distinct_customers_by_region(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Orders and approximate distinct customers per destination region and purchase month."""
    rec = _reconciled(spark, data_dir).where(F.col("dt_compra").isNotNull())
    return rec.groupBy("regiao_destino", F.month("dt_compra").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.approx_count_distinct("id_cliente", rsd).alias("customers")
    )


def carrier_scorecard_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carrier scorecard keyed by normalised carrier name (trimmed, spaces collapsed, lower-cased).

    Spelling variants of one carrier's name as sent (case, padding) are
    merged, so per-name figures are not split; ``name_variants`` counts the
    distinct texts merged.  Orders without a report form the null-name row.
    """
    rec = _reconciled(spark, data_dir)
    gap = F.when(_gap_both(), freight_gap("vlr_custo_frete_real", "vlr_frete_pago"))
    name = normalize_text("razao_social")
    agg = rec.groupBy(name.alias("carrier_name")).agg(
        F.count_distinct("razao_social").alias("name_variants"),
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("flg_atraso") == 1).alias("late"),
        F.avg("lead_time_dias").alias("mean_lead_time"),
        F.count_if(F.col("imputado") == 1).alias("imputed"),
        F.try_divide(F.sum(gap), F.count(gap)).cast("double").alias("mean_gap"),
        F.avg("volume_fila_estoque").alias("avg_queue"),
    )
    return agg.select(
        "carrier_name", "name_variants", "orders", "late",
        (F.col("late") * 100.0 / F.col("orders")).cast("double").alias("breach_pct"),
        "mean_lead_time", "imputed", "mean_gap", "avg_queue",
    )


def carrier_sla_trend_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly breach rate and mean lead time per carrier code, by ISO week of purchase.

    Shows whether a carrier degrades over the year; orders without a
    purchase date are left out.
    """
    rec = _reconciled(spark, data_dir).where(F.col("dt_compra").isNotNull())
    week_start = F.date_trunc("week", F.col("dt_compra")).cast("date")
    return _profile(rec, "id_transportadora", week_start.alias("week_start")).select(
        "id_transportadora", "week_start", "orders", "late", "breach_pct", "mean_lead_time"
    )


def region_route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breach rate and mean lead time by carrier code and the order's own destination region.

    Unlike the dashboard matrix, which uses the region of the customer's
    first order, this uses where each order actually went, the routing view
    behind lateness.
    """
    return _profile(_reconciled(spark, data_dir), "id_transportadora", "regiao_destino").select(
        "id_transportadora", "regiao_destino", "orders", "late", "breach_pct", "mean_lead_time"
    )


def carrier_cost_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freight gap per carrier and month of purchase beside the order volume, to see whether subsidies grow with it.

    ``cost_per_order`` is the exact quotient rounded to cents, ties to even.
    Carriers have the name of the carrier dimension, so spelling variants in
    the reports split none.
    """
    rec = _reconciled(spark, data_dir).where(F.col("dt_compra").isNotNull())
    gap = F.when(_gap_both(), freight_gap("vlr_custo_frete_real", "vlr_frete_pago"))
    groups = rec.groupBy("id_transportadora", F.year("dt_compra").alias("year"), F.month("dt_compra").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.count(gap).alias("cost_orders"), F.sum(gap).cast("decimal(22,2)").alias("total_gap"))
    named = lookup(groups, pipeline(spark, data_dir).carriers, "id_transportadora", ["razao_social"])
    cents, n = (F.col("total_gap") * 100).cast("decimal(24,0)"), F.col("cost_orders")
    rest = F.pmod(cents, n)
    whole = ((cents - rest) / n).cast("decimal(24,0)")
    up = (2 * rest > n) | ((2 * rest == n) & (F.pmod(whole, F.lit(2)) == 1))
    return named.select("id_transportadora", "year", "month", "razao_social", "orders", "cost_orders", "total_gap",
                        F.when(n > 0, (whole + F.when(up, 1).otherwise(0)).cast("double") / 100).alias("cost_per_order"))


def arrived_late(max_delay_days: int) -> Column:
    """Whether a report came more than so many days after the midnight that starts its delivery date; false without one."""
    midnight = F.col("dt_entrega_efetiva").cast("timestamp_ntz")
    return F.coalesce(F.col("received_at") > midnight + F.make_dt_interval(F.lit(max_delay_days)), F.lit(False))


def late_report_share_by_day(spark: SparkSession, data_dir: str, late_days: int = 7) -> DataFrame:
    """Per arrival day and carrier name, the share of reports that a quarantine of ``late_days`` days would hold back.

    All reports count, copies and test records included, since the quarantine
    sees them too; those without a readable delivery date are never late.
    """
    late = F.count_if(arrived_late(late_days))
    return pipeline(spark, data_dir).tms.groupBy(F.to_date("received_at").alias("received_on"), "razao_social").agg(
        F.count(F.lit(1)).alias("reports"), late.alias("late"), (late / F.count(F.lit(1))).alias("late_share"))


def monthly_breach_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase month's breach rate as known when the month closed, and as known now.

    Reports are reduced to the latest of each order and month of arrival, so
    an order has a short list of them: the latest of all decides now, the
    latest up to the purchase month decided then.
    """
    p = pipeline(spark, data_dir)
    arrived = F.trunc(F.col("received_at").cast("date"), "month").alias("arrived")
    reports = p.tms.where(F.col("cod_pedido_entrega") != p.test_key).groupBy("cod_pedido_entrega", arrived).agg(
        F.max(F.struct(*REPORT_ORDER, "dt_entrega_efetiva")).alias("report"))
    known = reports.groupBy("cod_pedido_entrega").agg(F.collect_list(F.struct("report", "arrived")).alias("reports"))
    orders = p.orders.where(F.col("dt_compra").isNotNull()).select(
        "id_pedido_oms", "dt_compra", F.trunc("dt_compra", "month").alias("bought"), "ingested_at")

    def late(reports: Column) -> Column:
        delivered = impute_delivery_date(F.array_max(reports)["report"]["dt_entrega_efetiva"], "dt_compra", p.impute_days)
        return late_flag(lead_time_days("dt_compra", delivered), p.sla_days) == 1

    then, now = late(F.filter("reports", lambda r: r["arrived"] <= F.col("bought"))), late(F.col("reports"))
    in_time = F.coalesce(F.trunc(F.col("ingested_at").cast("date"), "month") <= F.col("bought"), F.lit(False))
    flags = orders.join(known, F.col("id_pedido_oms") == F.col("cod_pedido_entrega"), "left").select(
        F.year("bought").alias("year"), F.month("bought").alias("month"), in_time.alias("known"), then.alias("then"), now.alias("now"))
    counts = flags.groupBy("year", "month").agg(
        F.count_if("known").alias("orders_first"), F.count_if(F.col("known") & F.col("then")).alias("late_first"),
        F.count(F.lit(1)).alias("orders_final"), F.count_if("now").alias("late_final"),
        F.count_if(F.col("known") & (F.col("then") != F.col("now"))).alias("restated"))
    first = F.when(F.col("orders_first") > 0, 100 * F.col("late_first") / F.col("orders_first"))
    return counts.select("year", "month", "orders_first", "late_first", first.alias("breach_first"), "orders_final", "late_final",
                         (100 * F.col("late_final") / F.col("orders_final")).alias("breach_final"), "restated")


def customer_late_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with late deliveries: how many, and their runs of late orders in a row."""
    orders = order_state_upsert(spark, data_dir).where(F.col("id_cliente").isNotNull() & F.col("dt_compra").isNotNull())
    late = F.col("flg_atraso") == 1
    runs = longest_runs(orders.withColumn("late", late), "id_cliente", "dt_compra", "src_seq", "late")
    counts = orders.groupBy("id_cliente").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(late).alias("late"), F.max(F.when(late, F.col("dt_compra"))).alias("last_late"),
        F.sum(F.when(late, F.col("lead_time_dias") - SLA_DAYS)).alias("days_over"))
    return counts.where("late > 0").join(runs, "id_cliente").select(
        "id_cliente", "orders", "late", "longest_run", "current_run", "last_late", "days_over")
