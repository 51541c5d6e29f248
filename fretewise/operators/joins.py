"""Join helpers: size-checked broadcast and hot-key splitting.

A dimension is broadcast only after its row count has been checked against a
bound.  Lookups into a dimension that is too large to broadcast split the
fact side by key heat: keys holding at least ``hot_share`` of the rows (at
most ``1 / hot_share`` of them, found with a map-side-combined count) are
joined against a broadcast of just their dimension rows, the rest with a
shuffle join.  A key holding a third of all rows therefore never lands whole
in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast whole to every task.
MAX_BROADCAST_ROWS = 1_000_000

# A key is hot when it holds at least this share of the rows and this many rows.
HOT_SHARE = 0.01
MIN_HOT_ROWS = 100_000


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def hot_keys(df: DataFrame, key: str, hot_share: float = 0.01, min_rows: int = 100_000) -> list:
    """Keys of ``df`` holding at least ``hot_share`` of its rows and ``min_rows`` rows.

    At most ``1 / hot_share`` keys qualify, so the list is bounded whatever
    the data size.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    threshold = max(min_rows, hot_share * total)
    limit = int(1 / hot_share) + 1
    top = counts.where(F.col("_n") >= F.lit(threshold)).orderBy(F.desc("_n")).limit(limit).collect()
    return [r[key] for r in top]


def lookup(df: DataFrame, dim: DataFrame, key: str, columns: Sequence[str], how: str = "left",
           max_broadcast_rows: int | None = None, hot_share: float | None = None,
           min_hot_rows: int | None = None) -> DataFrame:
    """Add ``columns`` of ``dim`` (unique on ``key``) to ``df``; row count unchanged for 'left'.

    Null keys match a null dimension key, as grouping treats null as one
    value; a frequent null key is treated as a hot key like any other.
    Unset limits take the module settings above.
    """
    max_broadcast_rows = MAX_BROADCAST_ROWS if max_broadcast_rows is None else max_broadcast_rows
    hot_share = HOT_SHARE if hot_share is None else hot_share
    min_hot_rows = MIN_HOT_ROWS if min_hot_rows is None else min_hot_rows
    right = dim.select(F.col(key).alias("_lk"), *columns)

    def join(left: DataFrame, r: DataFrame) -> DataFrame:
        joined = left.join(r, left[key].eqNullSafe(r["_lk"]), how)
        return joined.drop("_lk")

    if fits_broadcast(right, max_broadcast_rows):
        return join(df, F.broadcast(right))
    hot = hot_keys(df, key, hot_share, min_hot_rows)
    if not hot:
        return join(df, right)
    values = [k for k in hot if k is not None]

    def heat(c):
        hit = F.coalesce(c.isin(values), F.lit(False)) if values else F.lit(False)
        return hit | c.isNull() if None in hot else hit

    hot_dim = right.where(heat(F.col("_lk")))
    cold_dim = right.where(~heat(F.col("_lk")))
    return join(df.where(heat(F.col(key))), F.broadcast(hot_dim)).unionByName(
        join(df.where(~heat(F.col(key))), cold_dim))
