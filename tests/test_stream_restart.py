"""Streams fed in several files and runs: the result must not depend on batching or restarts."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stratum.session import work_path
from stratum.streaming import bookings as streams


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def stage_halves(spark, data_dir, root):
    """The feed as two appends of three files each (split on arrival time); deletions in two files."""
    feed = spark.read.parquet(os.path.join(data_dir, "booking_feed.parquet"))
    cut = feed.select(F.percentile_approx("loaded", 0.5)).first()[0]
    first, second = feed.filter(F.col("loaded") < F.lit(cut)), feed.filter(F.col("loaded") >= F.lit(cut))
    dels = spark.read.parquet(os.path.join(data_dir, "booking_deletes.parquet"))
    dels.repartition(2).write.parquet(f"{root}/deletes")
    return first, second, f"{root}/feed", f"{root}/deletes"


@pytest.mark.parametrize("part_width", [1_000_000, 997])
def test_upsert_in_small_batches_and_two_runs_equals_one_run(spark, data_root, part_width):
    d = os.path.join(data_root, "sf0.01")
    root = work_path(spark, "stream-restart")
    first, second, feed_dir, del_dir = stage_halves(spark, d, root)
    first.repartition(3).write.parquet(feed_dir)
    state = f"{root}/state"
    part = streams.stream_upsert(spark, feed_dir, del_dir, state, max_files=1, part_width=part_width)
    assert part.count() > 0
    second.repartition(3).write.mode("append").parquet(feed_dir)
    resumed = bag(streams.stream_upsert(spark, feed_dir, del_dir, state, max_files=1, part_width=part_width))
    once = bag(streams.stream_upsert(spark, feed_dir, del_dir, f"{root}/once", part_width=part_width))
    assert resumed == once
    assert bag(streams.stream_upsert(spark, feed_dir, del_dir, state, max_files=1, part_width=part_width)) == once
    batch = streams.booking_stream_upsert(spark, d)
    assert bag(batch) == once


def test_dedup_and_window_counts_do_not_depend_on_batching(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    root = work_path(spark, "stream-batching")
    first, second, feed_dir, _ = stage_halves(spark, d, root)
    first.repartition(3).write.parquet(feed_dir)
    streams.stream_dedup(spark, feed_dir, f"{root}/dedup", max_files=1)
    streams.stream_window_counts(spark, feed_dir, f"{root}/win", max_files=1)
    second.repartition(3).write.mode("append").parquet(feed_dir)
    dedup = bag(streams.stream_dedup(spark, feed_dir, f"{root}/dedup", max_files=1))
    win = bag(streams.stream_window_counts(spark, feed_dir, f"{root}/win", max_files=1))
    assert dedup == bag(streams.stream_dedup(spark, feed_dir, f"{root}/dedup-once"))
    assert win == bag(streams.stream_window_counts(spark, feed_dir, f"{root}/win-once"))


def test_deleting_every_booking_of_a_partition_empties_it(spark):
    import datetime as dt

    root = work_path(spark, "stream-empty-part")
    t = dt.datetime(2024, 1, 1, 9)
    cols = ("booking_id long, employee_id string, worker_id string, staff_id string, job_id string, job_code string, "
            "client_code string, office_code string, start_ts timestamp_ntz, end_ts timestamp_ntz, "
            "loading decimal(6,2), status string, updated timestamp_ntz, loaded timestamp_ntz")
    rows = [(b, "E", "W1", "S1", "J1", "C", "CL", "O", t, t, None, "Confirmed", t, t) for b in (5, 2005, 2006)]
    spark.createDataFrame(rows, cols).coalesce(1).write.parquet(f"{root}/feed")
    dels = "booking_id long, deleted_at timestamp_ntz, feed string"
    spark.createDataFrame([], dels).coalesce(1).write.parquet(f"{root}/deletes")
    first = streams.stream_upsert(spark, f"{root}/feed", f"{root}/deletes", f"{root}/s", part_width=1000)
    assert sorted(r[0] for r in first.select("booking_id").collect()) == [5, 2005, 2006]
    later = t + dt.timedelta(days=1)
    spark.createDataFrame([(5, later, "batch"), (2006, later, "realtime")], dels).coalesce(1) \
        .write.mode("append").parquet(f"{root}/deletes")
    after = streams.stream_upsert(spark, f"{root}/feed", f"{root}/deletes", f"{root}/s", part_width=1000)
    assert sorted(r[0] for r in after.select("booking_id").collect()) == [2005]
