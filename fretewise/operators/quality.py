"""Cleaning operators: test-record removal, keep-first / keep-last, imputation.

Keep-first and keep-last are written as ``min`` / ``max`` of a struct whose
leading fields are the ordering.  Unlike a ranking window, that aggregate is
combined map-side, so a key holding a third of all rows is reduced to one row
per task before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fretewise.config import IMPUTED_TRANSIT_DAYS, TEST_ORDER_KEY
from fretewise.functions.columns import add_days


def exclude_test_records(df: DataFrame, key: str = "id_pedido_oms", value: str = TEST_ORDER_KEY) -> DataFrame:
    """Drop rows whose key is exactly ``value`` (case and spaces matter); null keys stay."""
    return df.where(~F.col(key).eqNullSafe(F.lit(value)))


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], agg, count_name: str | None) -> DataFrame:
    rest = [c for c in df.columns if c not in keys and c not in order]
    carried = list(order) + rest
    aggs = [agg(F.struct(*[F.col(c) for c in carried])).alias("_pick")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    grouped = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_pick.{c}").alias(c) for c in carried]
    out = grouped.select(*cols, *([F.col(count_name)] if count_name else []))
    return out.select(*df.columns, *([count_name] if count_name else []))


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str], count_name: str | None = None) -> DataFrame:
    """One whole row per key: the greatest by ``order`` (compared left to right, nulls losing).

    Remaining ties are broken on the other columns, greatest first, so the
    result is the same whatever the partitioning.  ``count_name`` adds the
    number of rows of each key.
    """
    return _pick(df, keys, order, F.max, count_name)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str], count_name: str | None = None) -> DataFrame:
    """One whole row per key: the smallest by ``order``; nulls in other columns are kept."""
    return _pick(df, keys, order, F.min, count_name)


def impute_delivery_date(delivered: Column | str, purchased: Column | str,
                         days: int = IMPUTED_TRANSIT_DAYS) -> Column:
    """The delivery date, or else the purchase date plus ``days``."""
    delivered = F.col(delivered) if isinstance(delivered, str) else delivered
    return F.coalesce(delivered, add_days(purchased, days))


def null_counts(df: DataFrame, stage: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Long-form null count of every column, in one pass: (stage, column_name, null_count, row_count)."""
    columns = list(columns or df.columns)
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)],
    )
    stack = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(columns))
    return counts.selectExpr(
        f"'{stage}' AS stage", f"stack({len(columns)}, {stack}) AS (column_name, null_count)", "_rows AS row_count"
    )
