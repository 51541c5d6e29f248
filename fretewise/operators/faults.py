"""Fault injection and seeded sampling, to stress a cleaning pipeline with full-size tables.

Rows are chosen by a seeded MD5 of their content, never by ``rand``, so the
choice does not depend on partitioning.  The n-th smallest hash is found
with a bounded top-n (n is a parameter), and rows are then marked by
comparing with it, so no join back to the table is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fretewise.config import SEED
from fretewise.functions.columns import seeded_md5


def append_rows(df: DataFrame, other: DataFrame) -> DataFrame:
    """Append ``other`` by column name, keeping duplicates; its missing columns become null."""
    return df.unionByName(other, allowMissingColumns=True).select(*df.columns)


def _nth_smallest(df: DataFrame, cols: list[str], n: int):
    """The n-th row in ascending ``cols`` order (or the last row when there are fewer)."""
    if n <= 0:
        return None
    top = df.select(*cols).orderBy(*cols).limit(n)
    return top.agg(F.max(F.struct(*cols)).alias("m")).first()["m"]


def _at_most(cols: list[str], bound) -> F.Column:
    """Lexicographic (cols) <= bound."""
    cond = F.lit(True)
    for c in reversed(cols):
        v = F.lit(bound[c])
        cond = (F.col(c) < v) | ((F.col(c) == v) & cond)
    return cond


def inject_duplicates(df: DataFrame, n: int = 1000, seed: int = SEED) -> DataFrame:
    """Every row once (``copy_no`` 1) plus one more copy (``copy_no`` 2) of ``n`` seeded distinct rows.

    Distinct rows are ranked by the MD5 of ``seed:col1:col2:...`` (nulls as
    empty text), ties by that text and then by which columns are null.
    """
    text = F.concat_ws(":", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in df.columns])
    distinct = df.dropDuplicates().withColumns({"_text": text, "_nulls": nulls}).withColumn(
        "_h", F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("_text")))
    )
    bound = _nth_smallest(distinct, ["_h", "_text", "_nulls"], n)
    originals = df.withColumn("copy_no", F.lit(1))
    if bound is None:
        return originals
    copies = distinct.where(_at_most(["_h", "_text", "_nulls"], bound)).select(*df.columns, F.lit(2).alias("copy_no"))
    return originals.unionByName(copies)


def inject_nulls(df: DataFrame, key: str, column: str, n: int = 2, seed: int = SEED) -> DataFrame:
    """Blank ``column`` in the ``n`` rows with the smallest MD5 of ``seed:key``; ``hit`` marks them.

    ``key`` must be unique.
    """
    hashed = df.withColumn("_h", seeded_md5(seed, key))
    bound = _nth_smallest(hashed, ["_h", key], n)
    hit = _at_most(["_h", key], bound) if bound is not None else F.lit(False)
    return hashed.withColumn("hit", hit).withColumn(column, F.when(~F.col("hit"), F.col(column))).drop("_h")
