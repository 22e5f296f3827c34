"""Aggregation operators: calendar-month series, rankings, extremes, top-k.

Measures use SQL semantics: nulls (and NaN, through ``present``) add nothing,
and a sum over no present value is null unless a caller asks for zero.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.dates import month_end, month_start
from salesflow.operators.ordinal import with_ordinal


def monthly_series(
    df: DataFrame,
    ts: str,
    measures: Mapping[str, Column],
    zero_fill: bool = True,
    label: str = "month_end",
) -> DataFrame:
    """One row per calendar month from the first to the last dated row.

    ``measures`` maps output names to aggregate expressions.  Months with no
    rows are listed too; with ``zero_fill`` their measures (and any measure
    with no present value) are 0.  Each month is followed by the empty ones up to
    the next, found in a window over the aggregated months, so the rows are read
    once; rows without a timestamp are left out.
    """
    monthly = df.where(F.col(ts).isNotNull()).groupBy(month_start(ts).alias("_month")).agg(
        *[expr.alias(name) for name, expr in measures.items()]
    )
    last_empty = F.add_months(F.lead("_month").over(Window.orderBy("_month")), -1)
    months = F.sequence("_month", F.coalesce("_last", "_month"), F.expr("INTERVAL 1 MONTH"))
    filled = monthly.withColumn("_last", last_empty).withColumn("_listed", F.explode(months))
    present_only = {name: F.when(F.col("_listed") == F.col("_month"), F.col(name)) for name in measures}
    values = [
        (F.coalesce(value, F.lit(0).cast(filled.schema[name].dataType)) if zero_fill else value).alias(name)
        for name, value in present_only.items()
    ]
    return filled.select(month_end("_listed").alias(label), *values)


def ranked(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based rank without gaps or shared places; ``order`` must be total."""
    out = with_ordinal(df, order, name)
    return out.withColumn(name, F.col(name).cast("int")).orderBy(name)


def top_k(df: DataFrame, k: int, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (a total order), numbered 1..k.

    ``orderBy().limit(k)`` plans as a top-k per task followed by one merge of at
    most ``k`` rows per task; only those ``k`` rows are then numbered.
    """
    best = df.orderBy(*order).limit(int(k))
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def extremes(df: DataFrame, key: str, value: str, prefix: tuple[str, str] = ("best", "worst")) -> DataFrame:
    """One row: the key with the largest and the smallest non-null ``value``.

    Ties go to the key that sorts first.  Built as ``min`` of (value, key)
    structs, so it is one global aggregate with partial aggregation per task.
    """
    v = F.col(value)
    high = F.min(F.when(v.isNotNull(), F.struct((-v).alias("v"), F.col(key).alias("k"))))
    low = F.min(F.when(v.isNotNull(), F.struct(v.alias("v"), F.col(key).alias("k"))))
    best, worst = prefix
    return df.agg(high.alias("_hi"), low.alias("_lo")).select(
        F.col("_hi.k").alias(f"{best}_{key}"),
        (-F.col("_hi.v")).alias(f"{best}_{value}"),
        F.col("_lo.k").alias(f"{worst}_{key}"),
        F.col("_lo.v").alias(f"{worst}_{value}"),
    )


def totals_with_grand_total(df: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """Per-key totals plus one grand-total row with a null key.

    Missing values add nothing and an empty total is 0.  The grand total is the
    sum of the per-key totals, so both come from one shuffle, which Spark reuses
    for the two branches; with no rows at all the grand total is still 0.
    """
    per_key = df.groupBy(key).agg(F.coalesce(F.sum(value), F.lit(0.0)).alias(name))
    grand = per_key.agg(F.coalesce(F.sum(name), F.lit(0.0)).alias(name)).select(
        F.lit(None).cast(df.schema[key].dataType).alias(key), name
    )
    return per_key.unionByName(grand)
