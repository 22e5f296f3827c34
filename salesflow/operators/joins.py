"""Joins to dimension tables.

Facts are large and dimensions grow too, so nothing is broadcast on faith:
:func:`broadcast_if_small` measures at most ``max_rows + 1`` rows of the (already
projected) dimension and only then hints a broadcast; beyond the bounds the join
stays a shuffle join, where adaptive execution still splits skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 256 << 20
# Session setting that overrides the default bound (0 turns hinted broadcasts off).
BROADCAST_MAX_ROWS_KEY = "salesflow.broadcast.maxRows"


def broadcast_if_small(
    df: DataFrame,
    max_rows: int | None = None,
    bounded_by: DataFrame | None = None,
) -> DataFrame:
    """Hint a broadcast of ``df`` only if it holds at most ``max_rows`` rows and
    256 MB (the text it holds, and 8 bytes for every other value).

    ``max_rows`` defaults to the session setting ``salesflow.broadcast.maxRows``
    or 1,000,000.  ``bounded_by`` is a cheaper frame with at least as many rows
    as ``df`` (for example the raw table behind an aggregate of it); measuring
    it instead avoids computing ``df`` twice.  Don't pass aggregates of facts:
    adaptive execution picks their join from real sizes.
    """
    if max_rows is None:
        max_rows = int(df.sparkSession.conf.get(BROADCAST_MAX_ROWS_KEY, str(BROADCAST_MAX_ROWS)))
    if max_rows <= 0:
        return df
    probe = df if bounded_by is None else bounded_by
    texts = [f.name for f in probe.schema if f.name in df.columns and isinstance(f.dataType, (StringType, BinaryType))]
    size = sum((F.coalesce(F.octet_length(F.col(c)), F.lit(0)) for c in texts), F.lit(8 * len(df.columns)))
    rows, held = probe.select(size.cast("long").alias("size")).limit(max_rows + 1).agg(F.count("size"), F.sum("size")).first()
    return F.broadcast(df) if rows <= max_rows and (held or 0) <= BROADCAST_MAX_BYTES else df


def unique_lookup(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    columns: Sequence[str],
    name: str,
    strict: bool = False,
    fact_key: str | None = None,
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Attach ``columns`` of ``dim`` to every fact row by ``key``.

    A lookup must never multiply fact rows, so a key held twice by ``dim`` fails
    the job.  The check is a scalar subquery over the whole dimension (the
    smallest repeated key, if any), which Spark evaluates before the join runs,
    whatever join strategy it picks.  The checks stand in a filter, so they run
    even if no looked-up column is used.  A fact row without a match gets nulls,
    or fails the job when ``strict`` (a null fact key counts as a miss).
    """
    fact_key = fact_key or key
    hit = "_lookup_hit"
    repeated = (
        dim.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_lookup_n"))
        .where(F.col("_lookup_n") > 1)
        .agg(F.min(F.col(key).cast("string")))
        .scalar()
    )
    side = dim.select(F.col(key).alias("_lookup_key"), *columns, F.lit(True).alias(hit))
    joined = fact.join(
        broadcast_if_small(side, max_broadcast_rows, bounded_by=dim),
        F.col(fact_key) == F.col("_lookup_key"),
        "left",
    )
    duplicate = F.raise_error(F.concat(F.lit(f"{name}: key held more than once: "), repeated, F.substring(F.coalesce(F.col(fact_key).cast("string"), F.lit("")), 1, 0)))
    miss = F.raise_error(
        F.concat(F.lit(f"{name}: no match for key "), F.coalesce(F.col(fact_key).cast("string"), F.lit("NULL")))
    )
    sound = F.when(repeated.isNotNull(), duplicate)
    if strict:
        sound = sound.when(F.col(hit).isNull(), miss)
    return joined.where(sound.otherwise(F.lit(True)).cast("boolean")).select(*fact.columns, *columns)
