"""Positions in a total order, computed without funnelling rows into one task.

A plain ``row_number()`` over an unpartitioned window moves every row to a
single task.  Here rows are range-partitioned on the order instead; each task
numbers its own rows, and a small table of per-partition counts (one row per
partition and group) turns local numbers into global ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.session import written_once


def with_ordinal(
    df: DataFrame,
    order: Sequence[Column],
    name: str,
    group: str | None = None,
    start: int = 1,
) -> DataFrame:
    """Add column ``name``: the row's position (from ``start``) in ``order``.

    With ``group`` (a column without nulls) the positions restart in each
    group.  ``order`` must be a total order (add a unique tie-break), so
    positions are dense and exact.  The ranges are written once with their local
    numbers, and counts and rows both come from those files: two shuffles could
    draw different range boundaries and so lose or repeat rows.
    """
    keys = ([F.col(group).asc_nulls_last()] if group else []) + list(order)
    ranged = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_ord_part", F.spark_partition_id())
        .withColumn("_ord_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_ord_part").cast("long"), 33))
    )
    ranged = written_once(ranged, "ordinal")
    by = ["_ord_part"] + ([group] if group else [])
    counts = ranged.groupBy(*by).agg(F.count(F.lit(1)).alias("_ord_n"), F.min("_ord_local").alias("_ord_first"))
    earlier = Window.orderBy("_ord_part").rowsBetween(Window.unboundedPreceding, -1)
    if group:
        earlier = Window.partitionBy(group).orderBy("_ord_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_ord_offset", F.coalesce(F.sum("_ord_n").over(earlier), F.lit(0)))
    joined = ranged.join(offsets.drop("_ord_n"), on=by, how="inner")
    position = F.col("_ord_offset") + F.col("_ord_local") - F.col("_ord_first") + F.lit(start)
    return joined.withColumn(name, position.cast("long")).select(*df.columns, name)


def with_running_max(df: DataFrame, order_by: str, value: str, name: str) -> DataFrame:
    """Add column ``name``: the largest ``value`` among all rows that come
    strictly before the row in ``order_by`` (a unique column); null for the
    first row.

    Rows are range-partitioned on ``order_by``; each partition computes its
    own running maximum, and the maxima of earlier partitions (one row per
    partition) supply the rest, so no task ever holds more than one range.  The
    ranges are written once and read for both.
    """
    ranged = df.repartitionByRange(F.col(order_by).asc()).withColumn("_rm_part", F.spark_partition_id())
    ranged = written_once(ranged, "running-max")
    earlier_parts = Window.orderBy("_rm_part").rowsBetween(Window.unboundedPreceding, -1)
    prior = (
        ranged.groupBy("_rm_part")
        .agg(F.max(value).alias("_rm_part_max"))
        .select("_rm_part", F.max("_rm_part_max").over(earlier_parts).alias("_rm_prior"))
    )
    earlier_rows = Window.partitionBy("_rm_part").orderBy(F.col(order_by).asc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = ranged.withColumn("_rm_local", F.max(value).over(earlier_rows))
    joined = local.join(prior, "_rm_part", "inner")
    return joined.withColumn(name, F.greatest("_rm_local", "_rm_prior")).select(*df.columns, name)


def with_running_sum(df: DataFrame, order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Add column ``name``: the sum of ``value`` over all rows that come strictly
    before the row in ``order`` (a total order); 0 for the first row.

    Works like :func:`with_running_max`: sums within ranges, plus the sums of
    earlier ranges.
    """
    ranged = df.repartitionByRange(*order).withColumn("_rs_part", F.spark_partition_id())
    ranged = written_once(ranged, "running-sum")
    earlier_parts = Window.orderBy("_rs_part").rowsBetween(Window.unboundedPreceding, -1)
    prior = (
        ranged.groupBy("_rs_part")
        .agg(F.sum(value).alias("_rs_sum"))
        .select("_rs_part", F.coalesce(F.sum("_rs_sum").over(earlier_parts), F.lit(0)).alias("_rs_prior"))
    )
    earlier_rows = Window.partitionBy("_rs_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_rs_local", F.coalesce(F.sum(value).over(earlier_rows), F.lit(0)))
    joined = local.join(prior, "_rs_part", "inner")
    return joined.withColumn(name, F.col("_rs_prior") + F.col("_rs_local")).select(*df.columns, name)
