"""Booking feeds as streams: current-table upsert with deletions, re-delivery dedup, arrival counts.

The upsert keeps state tables written by ``foreachBatch`` (see ``stratum.streaming.state``). Its
folds are idempotent, its state is partitioned by booking-id range, and a batch rewrites only
the partitions it touches. De-duplication and counts keep their state in Spark's own state store
and append what each batch changed. Every fold is a commutative reduction per key (latest
version, latest deletion, earliest arrival, count), so the result does not depend on how the
input is split into batches or in which order files arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators import relational
from stratum.plans.bookings import CURRENT_ORDER
from stratum.session import work_path
from stratum.sources.tables import table_path
from stratum.streaming.state import PartitionedState, hour_window, newest_totals, run_available, run_totals, stream_source

FEED_COLUMNS = ["booking_id", "employee_id", "worker_id", "staff_id", "job_id", "job_code", "client_code",
                "office_code", "start_ts", "end_ts", "loading", "status", "updated", "loaded"]


def current_view(latest: DataFrame, tombstones: DataFrame, flag: str | None = None) -> DataFrame:
    """Latest versions minus bookings with a deletion at or after their current ``updated``.

    With ``flag``, all versions stay, and a column of that name says whether each one is current.
    """
    t = tombstones.select(F.col("booking_id").alias("_tb"), "deleted_at")
    j = latest.join(t, F.col("booking_id") == F.col("_tb"), "left")
    stands = F.col("deleted_at").isNull() | (F.col("deleted_at") < F.col("updated"))
    if flag:
        return j.select(*latest.columns, F.coalesce(stands, F.lit(False)).alias(flag))
    return j.filter(stands).select(*latest.columns)


def booking_part(width: int) -> Column:
    """State partition of a booking: its id range of ``width`` ids (recent bookings share few partitions)."""
    return F.floor(F.col("booking_id") / F.lit(width)).cast("long")


def upsert_writer(state: PartitionedState, part_width: int):
    """``foreachBatch`` function folding a batch of feed rows and deletions into the partitioned state."""
    def latest(df: DataFrame) -> DataFrame:
        return relational.latest_per_key(df, "booking_id", CURRENT_ORDER)

    def last_deletion(df: DataFrame) -> DataFrame:
        return df.groupBy("booking_id", PartitionedState.PART).agg(F.max("deleted_at").alias("deleted_at"))

    def mark_current(versions: DataFrame, parts: list) -> DataFrame:
        tomb = state.read("tombstones", parts)
        return versions.withColumn("current", F.lit(True)) if tomb is None else current_view(versions, tomb, "current")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            rows = batch.filter(F.col("_kind") == "b").select(*FEED_COLUMNS)
            dels = batch.filter(F.col("_kind") == "d").select("booking_id", "deleted_at")
            deleted = state.merge("tombstones", dels, booking_part(part_width), last_deletion)
            touched = state.merge("latest", rows, booking_part(part_width), latest, "current", mark_current)
            others = [part for part in deleted if part not in touched]
            held = state.read("latest", others)
            if held is not None:
                state.replace("latest", others, mark_current(held, others), "current")
            if deleted or touched:
                state.commit(batch=batch_id)
        finally:
            batch.unpersist()

    return write


def stream_upsert(spark: SparkSession, feed_path: str, deletes_path: str, state_dir: str,
                  max_files: int | None = None, part_width: int = 1_000_000) -> DataFrame:
    """Keep the current-bookings table up to date from the feed and both deletion feeds.

    Runs until all available input is processed (restartable: the checkpoint
    below ``state_dir`` resumes where it stopped) and returns the current
    table, written below ``state_dir`` beside the latest version per booking
    and the latest deletion per booking. All three are partitioned by
    booking-id range (``part_width`` ids per partition); a micro-batch rewrites
    only the partitions it touches. A latest version that no deletion removes
    is a row of the current table too and is stored once for both. The folds
    are idempotent, so a replayed batch changes nothing.
    """
    feed = stream_source(spark, feed_path, max_files).select(*FEED_COLUMNS, F.lit("b").alias("_kind"))
    dels = stream_source(spark, deletes_path, max_files).select("booking_id", "deleted_at", F.lit("d").alias("_kind"))
    both = feed.unionByName(dels, allowMissingColumns=True)
    state = PartitionedState(spark, f"{state_dir}/state")
    run_available(both, upsert_writer(state, part_width), f"{state_dir}/checkpoint")
    cur = state.read("current")
    if cur is None:
        return spark.read.parquet(feed_path).limit(0).select(*FEED_COLUMNS)
    return cur.select(*FEED_COLUMNS)


def booking_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-bookings table after reading the feed and deletion feeds as streams."""
    return stream_upsert(spark, table_path(data_dir, "booking_feed"), table_path(data_dir, "booking_deletes"),
                         work_path(spark, "booking_stream_upsert"))


def stream_dedup(spark: SparkSession, feed_path: str, state_dir: str, max_files: int | None = None) -> DataFrame:
    """First arrival of every (booking_id, updated); later re-deliveries are dropped, however late.

    Spark's state store holds one row per distinct (booking_id, updated), so no look-back bounds
    the de-duplication.
    """
    keys, values = ["booking_id", "updated"], ["loaded", "status", "staff_id"]
    first = stream_source(spark, feed_path, max_files).groupBy(*keys).agg(F.min(F.struct(*values)).alias("first"))
    run_totals(first, f"{state_dir}/first_arrivals", f"{state_dir}/checkpoint")
    return newest_totals(first, f"{state_dir}/first_arrivals", keys).select(*keys, "first.*")


def booking_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The booking feed de-duplicated on (booking_id, updated) while read as a stream."""
    return stream_dedup(spark, table_path(data_dir, "booking_feed"), work_path(spark, "booking_stream_dedup"))


def stream_window_counts(spark: SparkSession, feed_path: str, state_dir: str,
                         max_files: int | None = None) -> DataFrame:
    """Rows and distinct bookings per hourly window of arrival time."""
    start, _ = hour_window("loaded")
    keys = ["window_start", "booking_id"]
    counts = stream_source(spark, feed_path, max_files).groupBy(start.alias("window_start"), "booking_id").agg(F.count("*").alias("n"))
    run_totals(counts, f"{state_dir}/window_bookings", f"{state_dir}/checkpoint")
    per_window = newest_totals(counts, f"{state_dir}/window_bookings", keys).groupBy("window_start").agg(
        F.sum("n").alias("rows"), F.count("*").alias("bookings"))
    return per_window.select("window_start", F.timestamp_add("HOUR", F.lit(1), F.col("window_start")).alias("window_end"), "rows", "bookings")


def booking_stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly arrival counts of the booking feed read as a stream."""
    return stream_window_counts(spark, table_path(data_dir, "booking_feed"),
                                work_path(spark, "booking_stream_window_counts"))
