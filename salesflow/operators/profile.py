"""Profiling operators: summary statistics, completeness, footprint, type
narrowing, category dictionaries and row counts.

Each profile is a single aggregation pass over the table whose one-row result
is unpivoted into one row per column; nothing row-sized reaches the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from salesflow.functions.dates import epoch_seconds
from salesflow.functions.numeric import present
from salesflow.operators.joins import broadcast_if_small
from salesflow.operators.ordinal import with_ordinal

_FLOATING = (FloatType, DoubleType)
_TIMES = (TimestampType, TimestampNTZType, DateType)

# Fixed widths in bytes of the value types, for the logical footprint.
WIDTHS = {
    "tinyint": 1,
    "smallint": 2,
    "int": 4,
    "float": 4,
    "date": 4,
    "bigint": 8,
    "double": 8,
    "timestamp": 8,
    "timestamp_ntz": 8,
    "boolean": 1,
}

# Signed integer types from narrowest to widest, with the values they hold.
INTEGER_RANGES = [
    ("tinyint", -(2**7), 2**7 - 1),
    ("smallint", -(2**15), 2**15 - 1),
    ("int", -(2**31), 2**31 - 1),
    ("bigint", -(2**63), 2**63 - 1),
]
_INTEGERS = (ByteType, ShortType, IntegerType, LongType)


def _unpivot(row: DataFrame, entries: Sequence[tuple[Column, ...]], names: Sequence[str]) -> DataFrame:
    """Turn a one-row aggregate into one row per entry (a struct per entry)."""
    structs = [F.struct(*[v.alias(n) for v, n in zip(entry, names)]) for entry in entries]
    return row.select(F.inline(F.array(*structs)))


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per column.

    Quartiles interpolate linearly between neighbouring sorted values.  Time
    columns are measured in seconds since 1970-01-01 and get no deviation.  The
    exact quartiles keep one counter per distinct value, so memory follows the
    number of distinct values, not rows (see :func:`approx_quartiles` for
    columns with very many distinct values).
    """
    aggs, entries = [], []
    for i, c in enumerate(columns):
        dtype = df.schema[c].dataType
        is_time = isinstance(dtype, _TIMES)
        v = epoch_seconds(c) if is_time else present(c)
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"mean{i}"),
            (F.lit(None).cast("double") if is_time else F.stddev_samp(v)).alias(f"sd{i}"),
            F.min(v).alias(f"min{i}"),
            F.percentile(v, [0.25, 0.5, 0.75]).alias(f"q{i}"),
            F.max(v).alias(f"max{i}"),
        ]
        entries.append(
            (
                F.lit(c),
                F.col(f"n{i}").cast("long"),
                F.col(f"mean{i}").cast("double"),
                F.col(f"sd{i}").cast("double"),
                F.col(f"min{i}").cast("double"),
                F.col(f"q{i}")[0].cast("double"),
                F.col(f"q{i}")[1].cast("double"),
                F.col(f"q{i}")[2].cast("double"),
                F.col(f"max{i}").cast("double"),
            )
        )
    names = ["column_name", "count", "mean", "stddev", "min", "p25", "p50", "p75", "max"]
    return _unpivot(df.agg(*aggs), entries, names)


def completeness(df: DataFrame) -> DataFrame:
    """Type, row count and present-value count per column, in table order.

    NaN counts as missing in float and double columns.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    entries = []
    for i, field in enumerate(df.schema.fields):
        value = present(field.name) if isinstance(field.dataType, _FLOATING) else F.col(field.name)
        aggs.append(F.count(value).alias(f"c{i}"))
        entries.append((F.lit(i), F.lit(field.name), F.lit(field.dataType.simpleString()), F.col("_rows"), F.col(f"c{i}")))
    names = ["position", "column_name", "data_type", "row_count", "non_null_count"]
    return _unpivot(df.agg(*aggs), entries, names).orderBy("position").drop("position")


def footprint(df: DataFrame) -> DataFrame:
    """Logical bytes per column and in total (a row with a null column name).

    Strings count their UTF-8 bytes; fixed-width values their width per present
    value (NaN is a present value here).
    """
    aggs, entries = [], []
    for i, field in enumerate(df.schema.fields):
        type_name = field.dataType.simpleString()
        if isinstance(field.dataType, StringType):
            expr = F.coalesce(F.sum(F.octet_length(field.name)), F.lit(0))
        elif type_name in WIDTHS:
            expr = F.count(field.name) * F.lit(WIDTHS[type_name])
        else:
            raise ValueError(f"no footprint rule for {field.name}: {type_name}")
        aggs.append(expr.cast("long").alias(f"b{i}"))
        entries.append((F.lit(field.name), F.col(f"b{i}")))
    total = sum((F.col(f"b{i}") for i in range(len(df.schema.fields))), F.lit(0).cast("long"))
    entries.append((F.lit(None).cast("string"), total))
    return _unpivot(df.agg(*aggs), entries, ["column_name", "bytes"])


def narrowing_plan(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """For each integer column, its range and the narrowest signed type holding it.

    A column without values keeps its type.  One min/max pass over the table.
    """
    columns = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, _INTEGERS)]
    aggs, entries = [], []
    for i, c in enumerate(columns):
        aggs += [F.min(c).cast("long").alias(f"lo{i}"), F.max(c).cast("long").alias(f"hi{i}")]
        lo, hi = F.col(f"lo{i}"), F.col(f"hi{i}")
        choice = F.lit(df.schema[c].dataType.simpleString())
        for type_name, low, high in reversed(INTEGER_RANGES):
            choice = F.when(lo.isNotNull() & (lo >= low) & (hi <= high), F.lit(type_name)).otherwise(choice)
        entries.append((F.lit(c), lo, hi, choice))
    return _unpivot(df.agg(*aggs), entries, ["column_name", "min_value", "max_value", "narrow_type"])


def apply_narrowing(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Cast each planned column to its chosen type.

    The plan has one row per column, so collecting it is bounded; the cast
    itself stays lazy.
    """
    chosen = {r["column_name"]: r["narrow_type"] for r in plan.select("column_name", "narrow_type").collect()}
    return df.select(*[F.col(c).cast(chosen[c]).alias(c) if c in chosen else F.col(c) for c in df.columns])


def category_codes(columns: Mapping[str, Column | str], sources: Mapping[str, DataFrame]) -> DataFrame:
    """Dictionary codes: every distinct non-null value with its dense 0-based code.

    ``columns`` maps a label (``table.column``) to the column; ``sources`` maps the
    same label to its table.  Codes follow Unicode code point order (Spark's
    binary string order) within each label.  Distinct values are computed with
    partial aggregation; positions come from :func:`with_ordinal`, so no single
    task has to hold a whole dictionary.
    """
    values = None
    for label, column in columns.items():
        col = F.col(column) if isinstance(column, str) else column
        part = sources[label].select(F.lit(label).alias("column_name"), col.cast("string").alias("value"))
        part = part.where(F.col("value").isNotNull()).distinct()
        values = part if values is None else values.unionByName(part)
    coded = with_ordinal(values, [F.col("value").asc()], "code", group="column_name", start=0)
    return coded.withColumn("code", F.col("code").cast("int"))


def encode_with(df: DataFrame, codes: DataFrame, label: str, column: str, max_broadcast_rows: int | None = None) -> DataFrame:
    """Replace ``column`` by its code from ``codes`` (``label`` rows); null stays null."""
    mapping = codes.where(F.col("column_name") == label).select(
        F.col("value").alias("_code_value"), F.col("code").alias("_code")
    )
    joined = df.join(broadcast_if_small(mapping, max_broadcast_rows), F.col(column) == F.col("_code_value"), "left")
    return joined.select(*[F.col("_code").alias(c) if c == column else F.col(c) for c in df.columns])


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Stored row count per named table (repeated rows included)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def approx_quartiles(df: DataFrame, key: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """Per key: exact count, min and max, and approximate quartiles of ``value``.

    Quartiles come from a mergeable quantile sketch (``percentile_approx``) whose
    rank error is at most ``n / accuracy``; memory per group is bounded by
    ``accuracy``, not by the group size.
    """
    v = present(value)
    return df.groupBy(key).agg(
        F.count(v).alias("n"),
        F.min(v).alias("min_amount"),
        F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("_q"),
        F.max(v).alias("max_amount"),
    ).select(
        key,
        "n",
        "min_amount",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
        "max_amount",
    )
