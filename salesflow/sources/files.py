"""File readers and sinks for the formats the sales jobs exchange.

Every sink writes a folder of part files through Spark's commit protocol, so a
failed or retried task never leaves half a file behind.  The readers take
declared schemas wherever the shape is known: inference would cost an extra
pass over the data and could type a column differently from one delivery to
the next.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# Standard CSV: a quote inside a value is doubled, nothing is trimmed, and a
# quoted value may span lines.
_CSV = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, day_format: str | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` as CSV with a header row; ``day_format`` formats timestamps."""
    writer = df.write.mode(mode).options(**_CSV)
    if day_format:
        writer = writer.option("timestampNTZFormat", day_format).option("timestampFormat", day_format)
    writer.csv(path)


# A quoted empty field ("") is read as this marker, then restored to an empty
# string, so that it stays distinct from an unquoted empty field (null).
_EMPTY_MARK = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: str | StructType, day_format: str | None = None) -> DataFrame:
    """Read CSV written by :func:`write_csv`, failing on malformed records.

    Unquoted empty fields are null and quoted empty fields are empty strings.
    """
    reader = (
        spark.read.schema(schema)
        .options(**_CSV)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("emptyValue", _EMPTY_MARK)
    )
    if day_format:
        reader = reader.option("timestampNTZFormat", day_format).option("timestampFormat", day_format)
    df = reader.csv(path)
    return df.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if f.dataType.simpleString() == "string"
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def write_json_lines(
    df: DataFrame,
    path: str,
    max_records: int | None = None,
    one_folder_per: str | None = None,
    mode: str = "overwrite",
    drop_folder_column: bool = False,
    split_large_values: bool = True,
) -> None:
    """Write JSON Lines, every field present (nulls written as null).

    ``max_records`` caps the rows of each file.  ``one_folder_per`` names a
    column whose values each get their own folder, the shape of delivered
    batch files; the column stays inside the records unless
    ``drop_folder_column``.  A value's rows are written by one task, so its
    folder holds one file, unless it has more than ``max_records`` rows: such
    a hot value is split over ``ceil(rows / max_records)`` tasks and files
    instead of funnelling into one task.  Callers whose values are bounded
    by construction (numbered batches) can skip that sizing pass with
    ``split_large_values=False``.
    """
    writer = df.write
    if one_folder_per:
        key = one_folder_per if drop_folder_column else f"_{one_folder_per}_folder"
        keyed = df.withColumn(key, F.col(one_folder_per))
        if max_records and split_large_values:
            sizes = keyed.groupBy(key).agg(
                F.greatest(F.ceil(F.count(F.lit(1)) / int(max_records)), F.lit(1)).alias("_pieces")
            )
            keyed = (
                keyed.withColumn("_place", F.monotonically_increasing_id())
                .join(sizes, key, "left")
                .withColumn("_piece", F.pmod("_place", "_pieces"))
                .repartition(key, "_piece")
                .drop("_pieces", "_piece", "_place")
            )
        else:
            keyed = keyed.repartition(key)
        writer = keyed.write.partitionBy(key)
    writer = writer.mode(mode).option("ignoreNullFields", "false")
    if max_records:
        writer = writer.option("maxRecordsPerFile", int(max_records))
    writer.json(path)


def read_json_lines(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame:
    """Read JSON Lines; a malformed line fails the job.

    Pass the declared ``schema`` whenever it is known: without one Spark infers
    it, which costs a full extra pass and may type a column differently from
    one delivery to the next.  Files are found in sub-folders too, and folder
    names never become columns.
    """
    reader = spark.read.option("mode", "FAILFAST").option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_json_array(df: DataFrame, path: str, records_per_file: int = 100_000) -> None:
    """Write ``df`` as JSON documents that each hold one array of records.

    Records are dealt round-robin (by row position, so identical records
    spread too) over ``ceil(rows / records_per_file)`` shards; each shard is one
    file, so no task ever holds more than about one shard.  Nulls are written
    as null.
    """
    cols = df.columns
    shards = df.select(F.greatest(F.ceil(F.count(F.lit(1)) / records_per_file), F.lit(1)).alias("n")).scalar()
    records = df.select(
        F.pmod(F.monotonically_increasing_id(), shards).alias("_shard"),
        F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("_record"),
    )
    documents = records.groupBy("_shard").agg(
        F.concat(F.lit("["), F.array_join(F.collect_list("_record"), ","), F.lit("]")).alias("value")
    )
    documents.repartition("_shard").write.mode("overwrite").partitionBy("_shard").text(path)


def read_json_array(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read files that each hold one JSON array of records."""
    return (
        spark.read.schema(schema)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("recursiveFileLookup", "true")
        .json(path)
    )


def write_parquet(
    df: DataFrame,
    path: str,
    max_records: int | None = None,
    partition_by: str | list[str] | None = None,
    replace_partitions_only: bool = False,
    mode: str = "overwrite",
) -> None:
    """Write Parquet, optionally capped per file and partitioned by columns.

    With ``replace_partitions_only`` an overwrite replaces just the partitions
    that ``df`` holds rows for and leaves every other partition in place.
    """
    writer = df.write.mode(mode)
    if max_records:
        writer = writer.option("maxRecordsPerFile", int(max_records))
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    # Named either way, so that a session's own setting can't keep old partitions alive.
    writer = writer.option("partitionOverwriteMode", "dynamic" if replace_partitions_only else "static")
    writer.parquet(path)


def read_fact_files(spark: SparkSession, folder: str, prefix: str) -> DataFrame:
    """Read only the Parquet files or folders in ``folder`` whose names start with ``prefix``.

    Dimension files that sit beside the facts are never opened.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{prefix}*")


NANOS_AS_LONG = "spark.sql.legacy.parquet.nanosAsLong"


def read_parquet_nanos(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read Parquet whose ``columns`` hold nanosecond timestamps (as pandas writes them).

    Spark reads nanosecond timestamps only as raw longs, so this turns on
    ``spark.sql.legacy.parquet.nanosAsLong`` for the session and converts each
    listed column to a zone-less ``timestamp_ntz`` (sub-microsecond digits are
    dropped).  No time zone is involved.
    """
    spark.conf.set(NANOS_AS_LONG, "true")
    df = spark.read.parquet(path)
    epoch = F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return df.select(
        *[
            F.timestamp_add("MICROSECOND", F.floor(F.col(c) / 1000).cast("long"), epoch).alias(c)
            if c in columns
            else F.col(c)
            for c in df.columns
        ]
    )


def run_concurrently(*writes: Callable[[], None]) -> None:
    """Run independent writes (each a Spark job) side by side.

    Spark schedules jobs submitted from separate threads concurrently, so small
    writes share the cluster instead of queueing; the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(writes), 1)) as pool:
        for done in [pool.submit(write) for write in writes]:
            done.result()
