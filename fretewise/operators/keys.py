"""Gap-free surrogate keys and seeded permutations at cluster scale.

A global ``row_number()`` without ``partitionBy`` moves every row into one
task.  Instead rows are placed in buckets that are monotone in the sort
order; each bucket is numbered by a window partitioned on the bucket, and a
small table of bucket sizes (one row per bucket, so its size is bounded by
the bucket count) gives each bucket its starting offset.  The result is the
same numbering as a global sort, whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rank error of bucket boundaries as a share of all rows.  Buckets needn't be
#: exactly equal, and a fixed error keeps the summaries merged on the driver small.
QUANTILE_ERROR = 0.001


def default_buckets(df: DataFrame) -> int:
    """Bucket count: a few per shuffle partition, capped so the offset table stays small."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(16, min(4 * parts, 65536))


def range_bucket(c: Column | str, lo: int | float, hi: int | float, buckets: int,
                 descending: bool = False) -> Column:
    """Equal-width bucket 0..buckets-1 of a numeric column within [lo, hi]; monotone in it."""
    c = F.col(c) if isinstance(c, str) else c
    width = float(hi) - float(lo) + 1.0
    pos = (F.lit(float(hi)) - c.cast("double")) if descending else (c.cast("double") - F.lit(float(lo)))
    b = F.floor(pos * F.lit(buckets) / F.lit(width)).cast("int")
    return F.coalesce(F.least(F.greatest(b, F.lit(0)), F.lit(buckets - 1)), F.lit(-1) if not descending else F.lit(buckets))


def hex_bucket(c: Column | str, buckets: int) -> Column:
    """Bucket of a lower-case hex text by its first four digits; monotone in the text."""
    c = F.col(c) if isinstance(c, str) else c
    lead = F.conv(F.rpad(F.substring(c, 1, 4), 4, "0"), 16, 10).cast("long")
    return F.floor(lead * F.lit(buckets) / F.lit(65536)).cast("int")


def with_quantile_bucket(df: DataFrame, column: str, out: str, buckets: int | None = None) -> DataFrame:
    """Add ``out``: the bucket of ``column`` between approximate quantiles, so buckets hold similar row counts.

    Unlike equal-width buckets this stays balanced whatever the spread of
    the values (outliers, dense early ranges).  Boundaries come from one
    ``approxQuantile`` pass; the lookup is MLlib's JVM-side ``Bucketizer``
    (binary search).  Nulls get bucket -1, before every value.
    """
    from pyspark.ml.feature import Bucketizer

    buckets = buckets or default_buckets(df)
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(df.approxQuantile(column, probs, QUANTILE_ERROR))) if probs else []
    if not cuts:
        return df.withColumn(out, F.when(F.col(column).isNull(), F.lit(-1)).otherwise(F.lit(0)))
    splits = [float("-inf")] + [float(c) for c in cuts] + [float("inf")]
    tmp = f"_{out}_value"
    bucketizer = Bucketizer(splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep")
    tagged = bucketizer.transform(df.withColumn(tmp, F.col(column).cast("double"))).drop(tmp)
    return tagged.withColumn(out, F.when(F.col(column).isNull(), F.lit(-1)).otherwise(F.col(out).cast("int")))


def numeric_bucket(df: DataFrame, column: str, buckets: int | None = None, descending: bool = False) -> Column:
    """Range bucket of ``column`` using its observed min and max (one small aggregate)."""
    buckets = buckets or default_buckets(df)
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None:
        return F.lit(0)
    return range_bucket(column, lo, hi, buckets, descending)


def surrogate_key(df: DataFrame, name: str, order: Sequence[Column], bucket: Column | Sequence[Column],
                  partition_by: Sequence[str] = (), max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Add ``name`` = 1..N (per ``partition_by`` group) in the total order ``order``.

    ``bucket`` is one expression, or several compared left to right, that
    never decreases along ``order``; ``order`` must be unique within each
    group, so the numbering is gap-free and deterministic.  A composite
    bucket (for example an exact score, then a range of the tie-breaking
    key) spreads a heavily repeated leading value over many tasks.

    The offset table has one row per non-empty bucket.  A single bucket
    expression built with :func:`range_bucket` or :func:`hex_bucket` takes a
    bounded number of values, so its table is broadcast directly; otherwise
    the table is broadcast only after counting it against
    ``max_broadcast_rows``, and joined by a shuffle beyond that.
    """
    parts = list(partition_by)
    buckets = list(bucket) if isinstance(bucket, (list, tuple)) else [bucket]
    names = [f"_bkt{i}" for i in range(len(buckets))]
    tagged = df.withColumns(dict(zip(names, buckets)))
    sizes = tagged.groupBy(*parts, *names).agg(F.count(F.lit(1)).alias("_n"))
    offsets = rows_before(sizes, parts, names).select(*[F.col(c).alias(f"_o_{c}") for c in parts + names], "_off")
    if max_broadcast_rows and len(names) == 1 and not parts:
        offsets = F.broadcast(offsets)
    elif fits_offsets(offsets, max_broadcast_rows):
        offsets = F.broadcast(offsets)
    cond = [F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in parts + names]
    joined = tagged.join(offsets, cond, "inner")
    within = Window.partitionBy(*parts, *names).orderBy(*order)
    numbered = joined.withColumn(name, (F.row_number().over(within) + F.col("_off")).cast("long"))
    return numbered.select(name, *df.columns)


def rows_before(sizes: DataFrame, parts: list[str], names: list[str]) -> DataFrame:
    """``sizes`` with ``_off``: the summed ``_n`` of all buckets before each one, per ``parts`` group.

    Composite buckets are summed level by level: first over the values of
    the leading columns, then within each of them, so no task sees more than
    the distinct leading values or the buckets of one of them.
    """
    *leading, last = names
    within = Window.partitionBy(*parts, *leading).orderBy(last).rowsBetween(Window.unboundedPreceding, -1)
    counted = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    if not leading:
        return counted
    keys = parts + leading
    above = rows_before(sizes.groupBy(*keys).agg(F.sum("_n").alias("_n")), parts, leading).select(
        *[F.col(c).alias(f"_a_{c}") for c in keys], F.col("_off").alias("_above"))
    same = [F.col(c).eqNullSafe(F.col(f"_a_{c}")) for c in keys]
    return counted.join(above, same).withColumn("_off", F.col("_off") + F.col("_above")).select(*sizes.columns, "_off")


def fits_offsets(offsets: DataFrame, max_rows: int) -> bool:
    """Whether the offset table is small enough to broadcast (checked by counting at most max_rows + 1 rows)."""
    return max_rows > 0 and offsets.limit(max_rows + 1).count() <= max_rows
