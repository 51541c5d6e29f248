"""What lead times go with, and what could be done about slow routes.

A route is a carrier and the region an order goes to.  Orders are reduced to
counts and sums for each combination of values before anything is compared, so
the shuffled rows grow with the number of routes and days, not with the orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fretewise.config import SLA_DAYS
from fretewise.plans.etl import pipeline

#: Factors of the lead time, and the columns whose values split the orders.
FACTORS = {
    "queue": ("volume_fila_estoque",), "weekday": ("dia_semana_faturamento",), "carrier": ("id_transportadora",),
    "region": ("regiao_destino",), "route": ("id_transportadora", "regiao_destino"),
}
#: Share of a route's orders that may exceed the limit it can keep.
EXCEEDING_SHARE = 10


def _product(a: str, b: str) -> Column:
    return F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")


def explained_variation(rows: DataFrame, value: str, factors: dict[str, tuple[str, ...]]) -> DataFrame:
    """For each factor, the share of the variation of a whole-number ``value`` that lies between its groups.

    With counts n and sums s of the groups, and N, S and the squares' sum Q of
    all rows, it is the sum of (sN - Sn)^2 / n over N(NQ - S^2).  The
    differences are exact, so neither large values nor a shift of all values
    change it.  Null when all values are equal; factors of an empty table have no groups.
    """
    columns = list(dict.fromkeys(c for own in factors.values() for c in own))
    v = F.col(value).cast("long")
    cells = rows.groupBy(*columns).agg(F.count(v).alias("n"), F.sum(v).alias("s"), F.sum(v * v).alias("q")).where("n > 0")
    bits = {name: sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in own) for name, own in factors.items()}
    groups = cells.groupingSets([[F.col(c) for c in own] for own in factors.values()], *columns).agg(
        F.grouping_id().alias("left_out"), F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("q").alias("q"))
    whole = Window.partitionBy("left_out")
    totals = groups.select("*", *[F.sum(c).over(whole).alias(f"all_{c}") for c in "nsq"])
    apart = (_product("s", "all_n") - _product("all_s", "n")).cast("double")
    varied = (_product("all_n", "all_q") - _product("all_s", "all_s")).cast("double")
    mean = F.col("s") / F.col("n")
    found = totals.groupBy("left_out").agg(
        F.count(F.lit(1)).alias("groups"),
        F.try_divide(F.sum(apart * apart / F.col("n")), F.first(varied * F.col("all_n"))).alias("explained"),
        F.min(mean).alias("lowest_mean"), F.max(mean).alias("highest_mean"))
    names = rows.sparkSession.createDataFrame(list(bits.items()), "factor string, left_out bigint")
    return names.join(found, "left_out", "left").select(
        "factor", F.coalesce("groups", F.lit(0)).cast("long").alias("groups"),
        F.when(F.col("explained") > 1, 1.0).otherwise(F.col("explained")).alias("explained"), "lowest_mean", "highest_mean")


def lead_time_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the lead time's variation goes with the picking queue, weekday, carrier, region and route.

    Only orders with a reported delivery count; an imputed date has no cause.
    """
    delivered = pipeline(spark, data_dir).reconciled.where((F.col("imputado") == 0) & F.col("lead_time_dias").isNotNull())
    return explained_variation(delivered, "lead_time_dias", FACTORS)


def route_figures(orders: DataFrame) -> DataFrame:
    """Orders, late ones, mean lead time, mean cost and the limit that each route can keep, from its lead-time histogram.

    The limit is the smallest number of days, from 0, that less than a tenth
    of the route's orders exceed.
    """
    route = ["id_transportadora", "regiao_destino"]
    cost = F.col("vlr_custo_frete_real")
    days = orders.where(F.col("lead_time_dias").isNotNull()).groupBy(*route, "lead_time_dias").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("flg_atraso") == 1).alias("n_late"), F.sum(cost).alias("cost"), F.count(cost).alias("n_cost"))
    longer = Window.partitionBy(*route).orderBy(F.desc("lead_time_dias"))
    exceed = F.sum("n").over(longer) - F.col("n")
    seen = days.select("*", exceed.alias("exceed"), F.sum("n").over(Window.partitionBy(*route)).alias("of"))
    kept = F.min(F.when(F.col("exceed") * EXCEEDING_SHARE < F.col("of"), F.col("lead_time_dias")))
    return seen.groupBy(*route).agg(
        F.sum("n").alias("orders"), F.sum("n_late").alias("late"),
        (F.sum(F.col("lead_time_dias") * F.col("n")) / F.sum("n")).alias("mean_lead_time"),
        F.greatest(F.lit(0), kept).cast("int").alias("keepable_days"),
        F.try_divide(F.sum("cost").cast("double"), F.sum("n_cost")).alias("mean_cost"))


def route_action_plan(spark: SparkSession, data_dir: str, sla_days: int = SLA_DAYS) -> DataFrame:
    """Routes whose mean lead time breaks the SLA: the limit they can keep, and the best other carrier of the region.

    The region's carrier with the lowest late share is the alternative of every
    route with a higher share, so no carriers are compared in pairs.
    """
    routes = route_figures(pipeline(spark, data_dir).reconciled).withColumn("share", F.col("late") / F.col("orders"))
    best = F.min(F.struct("share", "mean_lead_time", "id_transportadora", "orders", "mean_cost")).over(Window.partitionBy("regiao_destino"))
    judged = routes.withColumn("best", best).withColumn("best", F.when(F.col("best.share") < F.col("share"), F.col("best")))
    return judged.where(F.col("mean_lead_time") > sla_days).select(
        "id_transportadora", "regiao_destino", "orders", "late", "mean_lead_time", "keepable_days",
        F.col("best.id_transportadora").alias("alt_carrier"), F.col("best.orders").alias("alt_orders"),
        (F.col("late") - F.col("orders") * F.col("best.share")).alias("late_avoided"),
        (F.col("orders") * (F.col("best.mean_cost") - F.col("mean_cost"))).alias("extra_cost"))
