"""Cleaning operators: injected gaps, mean imputation and keyed deduplication.

Spark rows have no inherent order, so every "first" here is defined by an
explicit ordering, completed by every other column so that ties resolve the
same way on every run.  Deduplication and version merging keep the first row
per key with ``row_number() == 1``, which Spark plans as a top-1 per key inside
each task before the shuffle (a partial window group limit) and again after
it: a key that holds a third of all rows still sends one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.numeric import present, round_half_even


def mask_first(df: DataFrame, column: str, n: int, order_by: str) -> DataFrame:
    """Set ``column`` to null on the first ``n`` rows by ``order_by`` (unique).

    The n-th smallest ordering value is found by a top-n (a bounded sort per
    task) and used as a scalar threshold, so no join is needed.
    """
    threshold = df.select(order_by).orderBy(F.col(order_by).asc()).limit(int(n)).agg(F.max(order_by)).scalar()
    blanked = F.when(F.col(order_by) <= threshold, F.lit(None)).otherwise(F.col(column))
    return df.withColumn(column, blanked.cast(df.schema[column].dataType))


def impute_mean(df: DataFrame, columns: Sequence[str], scale: int | None = 2) -> DataFrame:
    """Fill nulls (and NaN) with the column mean over the whole table, then round.

    Values become double; every value, filled or not, is rounded half to even
    to ``scale`` decimals.  An all-missing column stays null.  Each mean is a
    scalar subquery: one global aggregate, computed once.
    """
    means = df.select(*[F.avg(present(c)).alias(c) for c in columns])
    out = df
    for c in columns:
        filled = F.coalesce(present(c), means.select(c).scalar())
        out = out.withColumn(c, round_half_even(filled, scale) if scale is not None else filled)
    return out


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``, the first in ``order``."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_first_rank", rank).where(F.col("_first_rank") == 1).drop("_first_rank")


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the whole row that sorts first by ``order_by``.

    ``order_by`` should make rows of a key distinct (for example a unique
    report id); remaining columns break any tie, so the result is deterministic.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    order = [F.col(c).asc_nulls_last() for c in order_by] + [F.col(c).asc_nulls_last() for c in rest]
    return first_per_key(df, keys, order)


def numbers_first(column: str) -> list[Column]:
    """Ascending order with NaN above every number and null last."""
    value = F.col(column)
    missing_last = F.when(value.isNull(), F.lit(2)).when(F.isnan(value), F.lit(1)).otherwise(F.lit(0))
    return [missing_last.asc(), F.when(~F.isnan(value), value).asc_nulls_last()]


def latest_version(
    df: DataFrame,
    key: str,
    version: str,
    prefer_small: str,
) -> DataFrame:
    """Merge the copies of each ``key`` into one current row.

    The survivor has the greatest ``version`` (for example the delivery file,
    whose names sort in arrival order); among rows of that version the smallest
    ``prefer_small`` wins, NaN counting above every number and null last; the
    remaining columns (largest first) break any further tie.  Exact repeats
    collapse.
    """
    rest = [c for c in df.columns if c not in (key, version, prefer_small)]
    order = [
        F.col(version).desc_nulls_last(),
        *numbers_first(prefer_small),
        *[F.col(c).desc_nulls_last() for c in rest],
    ]
    return first_per_key(df, [key], order)
