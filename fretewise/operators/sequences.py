"""Change segments and runs over ordered rows per key, without a per-key window.

``change_segments`` finds runs of equal values in each key's ordered rows (a
slowly changing attribute history).  A window partitioned by the key alone
would put a key that holds a third of all rows into one task, so rows are
also cut into chunks of the ordering column: comparisons with the previous
row and running counts happen per (key, chunk), and a small table with one
row per (key, chunk) stitches neighbouring chunks together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def change_segments(df: DataFrame, key: str, order: str, values: Sequence[str], chunk: Column,
                    version: str = "version") -> DataFrame:
    """One row per run of equal ``values`` within each ``key``, in ``order``.

    ``order`` must be unique within a key and ``chunk`` an integer that never
    decreases with it.  Values compare exactly, nulls equal.  Returns ``key``,
    ``version`` (1, 2, ...), the run's values, ``first_seq``/``last_seq`` (the
    ordering value where it starts and ends), ``orders`` (its rows) and
    ``is_current`` (the key's last run).
    """
    vals = F.struct(*[F.col(v) for v in values])
    rows = df.select(key, order, *values).withColumn("_chunk", chunk).withColumn("_vals", vals)
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(order)
    rows = rows.withColumn("_prev", F.lag("_vals").over(in_chunk)).withColumn("_rn", F.row_number().over(in_chunk))

    inner_start = (F.col("_rn") > 1) & ~F.col("_prev").eqNullSafe(F.col("_vals"))
    edges = rows.groupBy(key, "_chunk").agg(
        F.min(F.struct(order, "_vals")).alias("_first"),
        F.max(F.struct(order, "_vals")).alias("_last"),
        F.count_if(inner_start).alias("_inner"),
    )
    by_key = Window.partitionBy(key).orderBy("_chunk")
    edges = edges.withColumn("_before", F.lag(F.col("_last._vals")).over(by_key))
    edges = edges.withColumn(
        "_first_start", (F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.col("_first._vals"))).cast("int")
    ).withColumn("_starts", F.col("_inner") + F.col("_first_start"))
    edges = edges.select(
        F.col(key).alias("_ek"), F.col("_chunk").alias("_ec"), "_first_start",
        F.coalesce(F.sum("_starts").over(by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_starts").over(Window.partitionBy(key)).alias("_total"),
    )

    cond = [F.col(key).eqNullSafe(F.col("_ek")), F.col("_chunk") == F.col("_ec")]
    joined = rows.join(edges, cond, "inner").select(
        key, order, "_chunk", "_vals", "_prev", "_rn", "_first_start", "_off", "_total"
    )
    start = F.when(F.col("_rn") == 1, F.col("_first_start") == 1).otherwise(
        ~F.col("_prev").eqNullSafe(F.col("_vals"))
    ).cast("int")
    running = Window.partitionBy(key, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    joined = joined.withColumn("_start", start).withColumn(version, (F.col("_off") + F.sum("_start").over(running)).cast("int"))
    runs = joined.groupBy(key, version).agg(
        F.min(F.struct(order, "_vals")).alias("_v"),
        F.min(order).alias("first_seq"),
        F.max(order).alias("last_seq"),
        F.count(F.lit(1)).alias("orders"),
        F.max(F.col(version) == F.col("_total")).alias("is_current"),
    )
    return runs.select(key, version, *[F.col(f"_v._vals.{v}").alias(v) for v in values],
                       "first_seq", "last_seq", "orders", "is_current")


def longest_runs(df: DataFrame, key: str, chunk: str, order: str, flag: str) -> DataFrame:
    """(``key``, ``longest_run``, ``current_run``): runs of rows in a row whose boolean ``flag`` is true.

    Rows are ordered by ``chunk`` (a day, say), then ``order``.  Each chunk of a
    key is reduced to its length and its first, last and longest run, and
    those summaries are merged in order.  So a very frequent key is spread over
    its chunks, and one short list of them is all that meets.
    """
    inside = Window.partitionBy(key, chunk).orderBy(order)
    # Rows of one run share the number of unflagged rows before them.
    rows = df.select(key, chunk, order, flag).withColumn("_run", F.count_if(~F.col(flag)).over(inside))
    runs = rows.groupBy(key, chunk, "_run").agg(F.count_if(flag).alias("n"), F.count(F.lit(1)).alias("rows"))
    parts = runs.groupBy(key, chunk).agg(
        F.sum("rows").alias("size"), F.max("n").alias("longest"), F.sum(F.when(F.col("_run") == 0, F.col("n"))).alias("head"),
        F.max(F.struct("_run", "n"))["n"].alias("tail"))
    ordered = F.sort_array(F.collect_list(F.struct(
        F.col(chunk).alias("at"), "size", "longest", F.coalesce("head", F.lit(0).cast("long")).alias("head"), "tail")))
    start = F.struct(F.lit(0).cast("long").alias("longest"), F.lit(0).cast("long").alias("current"))

    def merged(so_far: Column, part: Column) -> Column:
        joined = so_far["current"] + part["head"]
        return F.struct(F.greatest(so_far["longest"], joined, part["longest"]).alias("longest"),
                        F.when(part["tail"] == part["size"], joined).otherwise(part["tail"]).alias("current"))

    return parts.groupBy(key).agg(F.aggregate(ordered, start, merged).alias("_r")).select(
        key, F.col("_r.longest").alias("longest_run"), F.col("_r.current").alias("current_run"))
