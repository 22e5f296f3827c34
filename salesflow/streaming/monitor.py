"""Running count and amount per region over sales files arriving in a folder.

The same ``region_totals`` transform serves a batch DataFrame and a stream, so
the final leaderboard of a stream can be checked against a batch run.  The
stream keeps one state row per region id (there is no event time to expire
state by), writes its offsets and state to a checkpoint, and after every
micro-batch stores a complete leaderboard snapshot in its own folder keyed by
batch id, so a replayed batch simply rewrites the same snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from salesflow.functions.numeric import present, round_half_up

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Declared stream schema: ids arrive as text and are kept as text.
MONITOR_SCHEMA = "transaction_id string, region_id string, product_id string, amount double, year int"

def leaderboard_order() -> list:
    """Most transactions first, then region id (null last)."""
    return [F.col("total_transactions").desc(), F.col("region_id").asc_nulls_last()]


def sales_stream(
    spark: SparkSession,
    folder: str,
    schema: str = MONITOR_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the JSON Lines files of ``folder`` with a declared schema.

    Oldest files are read first and files are left in place.  A missing
    folder fails when the stream is defined, not silently later.
    """
    reader = (
        spark.readStream.schema(schema)
        .option("latestFirst", "false")
        .option("cleanSource", "off")
        .option("mode", "FAILFAST")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.json(folder)


def region_totals(sales: DataFrame) -> DataFrame:
    """Rows and amount (rounded to 2 decimals, half away from zero) per region id."""
    return sales.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        round_half_up(F.sum(present("amount")), 2).alias("total_amount"),
    )


def _snapshot_writer(snapshots: str):
    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            active = batch.count()
            snapshot = batch.select(
                F.lit(active).cast("long").alias("active_regions"),
                F.row_number().over(Window.orderBy(*leaderboard_order())).alias("position"),
                "region_id",
                "total_transactions",
                "total_amount",
            )
            snapshot.coalesce(1).write.mode("overwrite").parquet(f"{snapshots}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return deliver


def start_region_monitor(
    stream: DataFrame,
    snapshots: str,
    checkpoint: str,
    trigger_seconds: float = 5.0,
    available_now: bool = False,
    state_partitions: int | None = 4,
) -> StreamingQuery:
    """Start the monitor; returns the query handle (``stop()`` ends it).

    ``available_now`` processes every file present at start and then stops,
    for scheduled runs; otherwise a micro-batch runs every ``trigger_seconds``.
    Restarting on the same ``checkpoint`` keeps the totals and reads only new
    files.  ``state_partitions`` sets how many partitions hold the running
    state (one row per region, so a few suffice); it applies only when the
    checkpoint is new, since a restarted query keeps its recorded layout.
    """
    writer = (
        region_totals(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(_snapshot_writer(snapshots))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    conf = stream.sparkSession.conf
    previous = conf.get(SHUFFLE_PARTITIONS)
    if state_partitions:
        conf.set(SHUFFLE_PARTITIONS, str(int(state_partitions)))
    try:
        return writer.start()
    finally:
        conf.set(SHUFFLE_PARTITIONS, previous)


SNAPSHOT_SCHEMA = (
    "active_regions bigint, position int, region_id string, total_transactions bigint, "
    "total_amount double, batch_id bigint"
)


def stored_snapshots(spark: SparkSession, snapshots: str, schema: str) -> DataFrame:
    """All rows stored after any micro-batch, with their ``batch_id``.

    Before the first micro-batch there is no snapshot folder yet; that reads
    as an empty table.
    """
    try:
        return spark.read.schema(schema).parquet(snapshots)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def all_snapshots(spark: SparkSession, snapshots: str) -> DataFrame:
    """Every stored snapshot: batch id, active regions and the ranked leaderboard."""
    return stored_snapshots(spark, snapshots, SNAPSHOT_SCHEMA).select(
        F.col("batch_id").cast("long").alias("batch_id"),
        "active_regions",
        "position",
        "region_id",
        "total_transactions",
        "total_amount",
    )


def latest_snapshot(spark: SparkSession, snapshots: str) -> DataFrame:
    """The leaderboard after the last micro-batch, in leaderboard order."""
    snaps = all_snapshots(spark, snapshots)
    last = snaps.agg(F.max("batch_id")).scalar()
    return (
        snaps.where(F.col("batch_id") == last)
        .orderBy("position")
        .select("region_id", "total_transactions", "total_amount")
    )
