"""Ordering helpers: sorts with a tie-break, previews and the top row by a value.

``preview_rows`` and ``top_by_value`` plan a bounded top-k
(``TakeOrderedAndProject``): each task keeps its best ``n`` rows and only
those reach the final merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the named columns in the given order; a missing one is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*columns)


def sort_rows(df: DataFrame, by: str, ascending: bool = True, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Sort on one key either way with nulls last, then on ``tiebreak`` ascending for a stable order."""
    key = F.asc_nulls_last(by) if ascending else F.desc_nulls_last(by)
    return df.orderBy(key, *[F.asc_nulls_last(c) for c in tiebreak])


def preview_rows(df: DataFrame, order: Sequence[str], n: int = 3) -> DataFrame:
    """The first ``n`` rows in ``order``."""
    return df.orderBy(*order).limit(n)


def top_by_value(df: DataFrame, label: str, value: str) -> DataFrame:
    """Label and value of the row with the greatest value (ties to the smallest label)."""
    return df.orderBy(F.desc_nulls_last(value), F.asc(label)).limit(1).select(label, value)
