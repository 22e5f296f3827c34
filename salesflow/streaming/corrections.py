"""Revenue per sale day that follows re-sent and corrected sales.

A sale counts once, in its current version: the one from the latest delivery
file.  The stream keeps the versions of every transaction id.  When a newer one
arrives, the earlier amount is taken off its day and the new one added, so a
micro-batch costs as much as it brings, however many sales came before.  The
changes are added to the days of the last micro-batch and stored as a snapshot
keyed by batch id; a replayed batch starts from the same snapshot again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesflow.functions.dates import epoch_seconds
from salesflow.functions.numeric import present
from salesflow.streaming.monitor import SHUFFLE_PARTITIONS, stored_snapshots

CORRECTION_SCHEMA = "transaction_id string, amount float, ts date, batch_file string"
DAY_SCHEMA = "day date, sales bigint, priced bigint, revenue decimal(38,12)"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _current(versions: Column) -> Column:
    """The version that counts: from the greatest file, and there the smallest."""
    file = F.array_max(F.transform(versions, lambda v: v.batch_file))
    return F.array_min(F.transform(F.filter(versions, lambda v: v.batch_file == file), lambda v: v.sale))


def day_changes(sales: DataFrame) -> DataFrame:
    """What each micro-batch changes: ``sign`` (1 for an amount that now counts, -1
    for one that no longer does), ``amount`` and ``day``.

    ``sales`` is a stream with transaction_id, amount, ts and batch_file.  The state
    holds every version of a sale with the time of its micro-batch, so the one that
    counted before is known.  A version that is sent again in another micro-batch
    takes a place of its own; a sale has few.
    """
    # Within a file a number comes before NaN and null, and a time before none.
    amount, seconds = F.col("amount").cast("double"), epoch_seconds(F.col("ts").cast("timestamp_ntz"))
    sale = F.struct(
        F.when(amount.isNull(), 2).when(F.isnan(amount), 1).otherwise(0).alias("missing"),
        present("amount").alias("amount"),
        F.col("ts").isNull().alias("undated"),
        seconds.alias("seconds"),
        F.col("ts").cast("date").alias("day"),
    )
    version = F.struct("batch_file", sale.alias("sale"), F.current_timestamp().alias("arrived"))
    arrived = sales.select("transaction_id", version.alias("version"))
    versions = arrived.groupBy("transaction_id").agg(F.collect_set("version").alias("versions"))
    earlier = F.filter("versions", lambda v: v.arrived != F.col("now"))
    turned = versions.withColumn("now", F.current_timestamp()).select(
        _current(earlier).alias("old"), _current(F.col("versions")).alias("new")
    ).where(~F.col("old").eqNullSafe(F.col("new")))
    signed = F.array(F.struct(F.lit(-1).alias("sign"), F.col("old").alias("sale")), F.struct(F.lit(1).alias("sign"), F.col("new").alias("sale")))
    changes = turned.select(F.explode(signed).alias("change")).where(F.col("change.sale").isNotNull())
    return changes.select("change.sign", "change.sale.amount", "change.sale.day")


def _stored_days(spark: SparkSession, snapshots: str) -> DataFrame:
    return stored_snapshots(spark, snapshots, f"{DAY_SCHEMA}, batch_id bigint")


def _day_writer(snapshots: str):
    def deliver(batch: DataFrame, batch_id: int) -> None:
        # Amounts are added as decimals: taking one back leaves no trace, in any order.
        amount = F.col("amount").cast("decimal(38,12)")
        changed = batch.select(
            "day",
            F.col("sign").cast("long").alias("sales"),
            F.when(amount.isNotNull(), F.col("sign")).otherwise(0).cast("long").alias("priced"),
            F.when(F.col("sign") > 0, amount).otherwise(-amount).cast("decimal(38,12)").alias("revenue"),
        )
        stored = _stored_days(batch.sparkSession, snapshots).where(F.col("batch_id") < batch_id)
        last = stored.agg(F.max("batch_id")).first()[0]
        before = stored.where(F.col("batch_id") == F.lit(last)).drop("batch_id")
        sums = [F.sum(name).alias(name) for name in ("sales", "priced", "revenue")]
        days = before.unionByName(changed.groupBy("day").agg(*sums)).groupBy("day").agg(*sums).where(F.col("sales") > 0)
        days.repartition(1).write.mode("overwrite").parquet(f"{snapshots}/batch_id={batch_id}")

    return deliver


def start_corrected_revenue(
    stream: DataFrame,
    snapshots: str,
    checkpoint: str,
    trigger_seconds: float = 5.0,
    available_now: bool = False,
    state_partitions: int = 32,
) -> StreamingQuery:
    """Keep revenue per sale day up to date; returns the query handle.

    ``stream`` has transaction_id, amount, ts and batch_file.  After every
    micro-batch all days are stored in ``snapshots``.  Restarting on the same
    ``checkpoint`` goes on where the last run stopped.  The versions of all sales
    are kept on the executors' disks and in the checkpoint, not in memory.

    Every micro-batch runs a task for each partition of the state, and each task
    reports to Spark's driver, however few sales arrived.  So the state has at most
    ``state_partitions``, even if the session shuffles into more; it applies only
    when the checkpoint is new, since a restarted query keeps its recorded layout.
    """
    writer = (
        day_changes(stream)
        .writeStream.outputMode("update")
        .foreachBatch(_day_writer(snapshots))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    conf = stream.sparkSession.conf
    previous = {name: conf.get(name) for name in (STATE_STORE, SHUFFLE_PARTITIONS)}
    conf.set(STATE_STORE, ON_DISK)
    conf.set(SHUFFLE_PARTITIONS, str(min(int(state_partitions), int(previous[SHUFFLE_PARTITIONS]))))
    try:
        return writer.start()
    finally:
        for name, value in previous.items():
            conf.set(name, value)


def corrected_revenue(spark: SparkSession, snapshots: str) -> DataFrame:
    """Sales and revenue per day after the last micro-batch; a null day holds
    sales without one.  Revenue is null where no sale of the day has an amount."""
    stored = _stored_days(spark, snapshots)
    last = stored.agg(F.max("batch_id")).scalar()
    return stored.where(F.col("batch_id") == last).select(
        "day", "sales", F.when(F.col("priced") > 0, F.col("revenue").cast("double")).alias("revenue")
    )
