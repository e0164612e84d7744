"""Booking jobs: current bookings, staff resolution, daily hours and feed checks.

The scheduling system delivers bookings as a change feed: a booking arrives
one or more times with later ``updated`` stamps, some rows are exact repeats,
some arrive days late. The *current* booking is the version with the greatest
``updated``, then ``loaded``, then ``(staff_id, worker_id, status)``; NULLs rank
lowest. Every job below builds on that rule.

Each public job takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions.dates import ntz
from stratum.operators import allocation, identity, quality, relational
from stratum.session import work_path
from stratum.sources.tables import read_table, stored

CURRENT_ORDER = ["updated", "loaded", "staff_id", "worker_id", "status"]
COMPARED_FIELDS = ["employee_id", "worker_id", "staff_id", "job_id", "job_code", "client_code", "office_code",
                   "start_ts", "end_ts", "loading", "status"]
SERVING_NOT_NULL = ["booking_id", "staff_id", "job_id", "start_ts", "end_ts", "loading", "status"]
DAY_COLUMNS = ["booking_id", "day", "resolved_staff_id", "country_code", "job_id", "client_code", "work_hours", "loading", "holiday_flag"]
STORED_BEFORE = dt.datetime(2025, 1, 1)


def norm_status(c: str = "status"):
    return F.lower(F.trim(F.col(c)))


def current_bookings(feed: DataFrame) -> DataFrame:
    """One row per booking_id: its latest version (exact repeats count once)."""
    return relational.latest_per_key(feed, "booking_id", CURRENT_ORDER)


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "booking_feed")


# --------------------------------------------------------------------------- simple reads

def booking_table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, update-time range and booking-id range, overall and per trimmed status."""
    feed = _feed(spark, data_dir).select("booking_id", "updated", F.lower(F.trim("status")).alias("s"))
    agg = [F.count(F.lit(1)).alias("rows"), F.min("updated").alias("min_updated"),
           F.max("updated").alias("max_updated"), F.min("booking_id").alias("min_booking_id"),
           F.max("booking_id").alias("max_booking_id"),
           F.countDistinct("booking_id").alias("distinct_bookings")]
    out = feed.rollup("s").agg(*agg, F.grouping("s").alias("_g"))
    return out.select(F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col("s")).alias("status"),
                      "rows", "min_updated", "max_updated", "min_booking_id", "max_booking_id",
                      "distinct_bookings")


def top_jobs_by_bookings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` jobs with the most current bookings (ties: smaller job_id)."""
    cur = current_bookings(_feed(spark, data_dir))
    counts = cur.groupBy("job_id").agg(F.count(F.lit(1)).alias("bookings"))
    top = relational.top_k(counts, [F.col("bookings").desc(), F.col("job_id").asc()], k)
    w = Window.orderBy(F.col("bookings").desc(), F.col("job_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "job_id", "bookings")


def booking_row_pages(spark: SparkSession, data_dir: str, page_size: int = 5000) -> DataFrame:
    """Global row numbers over the whole feed, cut into copy pages of ``page_size``."""
    feed = _feed(spark, data_dir)
    lead = ["booking_id", "updated", "loaded"]
    order = [F.col(c).asc_nulls_first() for c in lead + [c for c in feed.columns if c not in lead]]
    numbered = relational.number_rows(feed, order, page_size)
    return numbered.select("row_number", "page", "booking_id", "updated", "loaded")


def distinct_booking_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (employee_id, job_id, staff_id); NULL equals NULL."""
    return _feed(spark, data_dir).select("employee_id", "job_id", "staff_id").distinct()


def booking_window_scan(spark: SparkSession, data_dir: str, end_day: dt.date = dt.date(2025, 6, 30),
                        days: int = 730) -> DataFrame:
    """Rows whose start falls in the ``days`` before ``end_day``, the end day included.

    The bounds are literals, so the filter reaches the Parquet scan.
    """
    lo = dt.datetime.combine(end_day - dt.timedelta(days=days), dt.time())
    hi = dt.datetime.combine(end_day + dt.timedelta(days=1), dt.time())
    feed = _feed(spark, data_dir)
    return feed.filter((F.col("start_ts") >= ntz(lo))
                       & (F.col("start_ts") < ntz(hi))) \
        .select("booking_id", "staff_id", "job_id", "start_ts", "end_ts", "status", "updated")


def booking_backfill_slices(spark: SparkSession, data_dir: str, width_days: int = 30,
                            step_days: int = 29) -> DataFrame:
    """Backfill slices over the feed's update span, with the rows of each slice.

    Slices start at midnight of the first update and every ``step_days``; each
    is ``width_days`` wide, the last clamped just past the final update. A row
    belongs to every slice that contains it (two where slices overlap); the
    slice numbers of a row are computed arithmetically, so no range join is needed.
    """
    feed = _feed(spark, data_dir).select("updated")
    lo, hi = feed.agg(F.min("updated"), F.max("updated")).first()
    if lo is None:
        return spark.createDataFrame([], "slice_start timestamp_ntz, slice_end timestamp_ntz, rows bigint")
    start = dt.datetime.combine(lo.date(), dt.time())
    end = hi + dt.timedelta(microseconds=1)
    slices = allocation.time_slices(spark, start, end, width_days * 86400, step_days * 86400)
    step_us = step_days * 86400 * 1_000_000
    width_us = width_days * 86400 * 1_000_000
    s0 = ntz(start)
    off = F.timestamp_diff("MICROSECOND", s0, F.col("updated"))
    k = F.floor(off / F.lit(step_us)).cast("long")
    max_back = -(-width_days // step_days)  # how many earlier slices can still contain a row
    cand = feed.select(off.alias("off"), F.explode(F.sequence(k - F.lit(max_back - 1), k)).alias("slice"))
    counts = (cand.filter((F.col("slice") >= 0) & (F.col("off") >= F.col("slice") * step_us)
                          & (F.col("off") < F.col("slice") * step_us + width_us))
              .groupBy("slice").agg(F.count(F.lit(1)).alias("rows")))
    return slices.join(counts, "slice", "left").select(
        "slice_start", "slice_end", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


# --------------------------------------------------------------------------- checks

def booking_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows grouped by whole days between source update and arrival, where the delay exceeds one day."""
    return quality.late_arrivals(_feed(spark, data_dir), "updated", "loaded", "staff_id", min_days=1)


def booking_not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts per not-null column of the serving table."""
    return quality.check_contract(_feed(spark, data_dir), SERVING_NOT_NULL)


def _split_stored(feed: DataFrame, cut: dt.datetime) -> tuple[DataFrame, DataFrame]:
    c = ntz(cut)
    return feed.filter(F.col("loaded") < c), feed.filter(F.col("loaded") >= c)


def booking_repeat_classes(spark: SparkSession, data_dir: str, cut: dt.datetime = STORED_BEFORE) -> DataFrame:
    """For batch rows whose booking is already stored: duplicate or updated, and which fields changed."""
    old, batch = _split_stored(_feed(spark, data_dir), cut)
    stored = current_bookings(old)
    return quality.classify_repeats(batch, stored, ["booking_id"], COMPARED_FIELDS,
                                    carry=["updated", "loaded"])


def booking_count_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of update: feed rows, distinct rows and bookings that landed in the current table."""
    feed = _feed(spark, data_dir)
    day = F.to_date("updated").alias("day")
    fr = feed.groupBy(day).agg(F.count(F.lit(1)).alias("feed_rows"))
    dr = feed.distinct().groupBy(day).agg(F.count(F.lit(1)).alias("distinct_rows"))
    ld = current_bookings(feed).groupBy(day).agg(F.count(F.lit(1)).alias("landed"))
    out = fr.join(dr, "day", "full_outer").join(ld, "day", "full_outer")
    return out.select("day", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                               for c in ("feed_rows", "distinct_rows", "landed")])


def booking_staff_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-way coverage of staff ids (last six characters, trimmed) between bookings and the directory."""
    feed = _feed(spark, data_dir)
    directory = read_table(spark, data_dir, "staff_directory")
    return quality.missing_keys(feed, directory, F.expr("right(trim(staff_id), 6)"),
                                F.expr("right(trim(staff_id), 6)"), "staff_key",
                                labels=("booking_only", "directory_only"))


# --------------------------------------------------------------------------- loads

def incremental_merge(target: DataFrame, source: DataFrame, change_col: str = "updated") -> DataFrame:
    """Upsert source rows changed at or after the target's high-water mark.

    The mark is inclusive, so boundary rows are read again; the latest-version
    rule makes that harmless. An empty target means a full load.
    """
    mark = target.select(F.max(change_col)).scalar()
    fresh = source.filter(mark.isNull() | (F.col(change_col) >= mark))
    return relational.upsert(target, fresh, "booking_id", CURRENT_ORDER)


def booking_incremental_load(spark: SparkSession, data_dir: str, cut: dt.datetime = STORED_BEFORE) -> DataFrame:
    """Target built from rows loaded before ``cut``, then merged incrementally from the whole feed."""
    feed = _feed(spark, data_dir)
    old, _ = _split_stored(feed, cut)
    merged = incremental_merge(current_bookings(old), feed)
    return merged.select("booking_id", "staff_id", "job_id", "start_ts", "end_ts", "loading", "status",
                         "updated", "loaded")


def united_tombstones(deletes: DataFrame) -> DataFrame:
    """Deletion notices of both feeds, repeats counted once."""
    return deletes.select("booking_id", "deleted_at", "feed").distinct()


def apply_booking_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bookings minus every booking with any deletion notice (the batch rule).

    The notices, and how many of them match no booking, are stored.
    """
    cur = current_bookings(_feed(spark, data_dir))
    tomb = united_tombstones(read_table(spark, data_dir, "booking_deletes"))
    path = work_path(spark, "apply_booking_tombstones")
    tomb = stored(tomb, f"{path}/deletions")
    stored(tombstone_report(spark, data_dir), f"{path}/unmatched")
    kept = relational.delete_by_keys(cur, tomb, "booking_id")
    return kept.select("booking_id", "staff_id", "job_id", "status", "updated")


def tombstone_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deletion notices that match no booking, per feed."""
    feed = _feed(spark, data_dir).select("booking_id").distinct()
    tomb = united_tombstones(read_table(spark, data_dir, "booking_deletes"))
    return tomb.join(feed, "booking_id", "left_anti").groupBy("feed").agg(
        F.count(F.lit(1)).alias("unmatched"))


# --------------------------------------------------------------------------- hours

def booking_flat_day_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat planned hours (loading x 0.08) per current booking and day."""
    cur = current_bookings(_feed(spark, data_dir)).select("booking_id", "start_ts", "end_ts", "loading")
    return allocation.flat_day_hours(cur, "start_ts", "end_ts", "loading").select("booking_id", "day", "flat_hours")


def booking_day_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clock-based working hours per current booking and day, before holidays."""
    cur = current_bookings(_feed(spark, data_dir)).select("booking_id", "start_ts", "end_ts", "loading")
    return allocation.allocate_hours(cur, "start_ts", "end_ts", "loading").select(
        "booking_id", "day", "day_kind", "work_hours")


def resolved_bookings(spark: SparkSession, data_dir: str, feed: DataFrame | None = None) -> DataFrame:
    """Current bookings with the resolved staff id and directory attributes; ``feed`` replaces the whole feed."""
    cur = current_bookings(_feed(spark, data_dir) if feed is None else feed)
    directory = read_table(spark, data_dir, "staff_directory")
    aliases = read_table(spark, data_dir, "staff_alias")
    return identity.resolve_identity(cur, directory, aliases)


def resolve_booking_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved staff id, directory attributes and match flag per current booking."""
    return resolved_bookings(spark, data_dir).select(
        "booking_id", "resolved_staff_id", "country_code", "staff_name", "job_title", "term_flag", "matched")


def utilization_days(resolved: DataFrame, calendar: DataFrame, status: str = "confirmed") -> DataFrame:
    """Confirmed bookings as one row per booking and day with hours, loading and holiday flag."""
    conf = resolved.filter(norm_status() == status)
    days = allocation.allocate_hours(conf, "start_ts", "end_ts", "loading")
    return allocation.apply_holidays(days, calendar, "country_code")


def booking_days(spark: SparkSession, data_dir: str, feed: DataFrame | None = None) -> DataFrame:
    """Daily working hours of confirmed current bookings, net of the person's holidays."""
    return utilization_days(resolved_bookings(spark, data_dir, feed), read_table(spark, data_dir, "work_calendar")).select(*DAY_COLUMNS)


def daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving table of daily working hours, with a report of late arrivals stored beside it."""
    path = work_path(spark, "daily_utilization")
    stored(booking_late_arrivals(spark, data_dir), f"{path}/late_arrivals")
    return stored(booking_days(spark, data_dir), f"{path}/days")


def job_hours_plan_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned hours from bookings beside hours charged in the revenue ledger, per job and month."""
    planned = booking_days(spark, data_dir).select(
        "job_id", F.trunc("day", "month").alias("month"), F.col("work_hours").cast("double").alias("planned"))
    lines = read_table(spark, data_dir, "finance_entries").filter("ledger = 'revenue' and exclusion_key is null")
    actual = lines.select(F.col("job_key").alias("job_id"), F.trunc("date_key", "month").alias("month"), F.col("hours").alias("actual"))
    both = planned.unionByName(actual, allowMissingColumns=True)
    return both.groupBy("job_id", "month").agg(
        F.coalesce(F.sum("planned"), F.lit(0.0)).alias("planned_hours"),
        F.coalesce(F.sum("actual"), F.lit(0)).cast("decimal(22,2)").alias("actual_hours"))


def booking_spans(feed: DataFrame) -> DataFrame:
    """Distinct (job, worker, booking, start, end) of every delivered booking row, with their dates."""
    spans = feed.select("job_id", "worker_id", F.col("booking_id").alias("range_booking_id"), "start_ts",
                        "end_ts").distinct()
    return spans.withColumn("_rs", F.to_date("start_ts")).withColumn("_re", F.to_date("end_ts"))


def booking_day_ranges(spark: SparkSession, data_dir: str, bin_days: int = 30) -> DataFrame:
    """Each daily utilisation row with the delivered booking rows of its job and worker that span the day.

    A booking row spans a day when the day lies between its start and end
    dates, both included. Every version the feed delivered counts, so a day
    can meet several rows (its own booking, earlier versions with other dates,
    overlapping bookings); a day inside none keeps one row with NULLs. The
    label ``data_range`` is the span as ``start - end``. The range join is
    binned by ``bin_days`` so that a worker with many bookings on a hot job
    only compares days and spans that share a bin.
    """
    days = utilization_days(resolved_bookings(spark, data_dir), read_table(spark, data_dir, "work_calendar"))
    days = days.select("booking_id", "day", "job_id", "worker_id")
    spans = booking_spans(_feed(spark, data_dir))
    j = relational.interval_join(days, spans, ["job_id", "worker_id"], "day", "_rs", "_re", bin_width=bin_days,
                                 point_key=["booking_id", "day"])
    fmt = "yyyy-MM-dd HH:mm:ss"
    label = F.concat(F.date_format("start_ts", fmt), F.lit(" - "), F.date_format("end_ts", fmt))
    return j.select("booking_id", "day", "job_id", "worker_id", "range_booking_id", label.alias("data_range"))


def invalidate_deleted_booking_days(spark: SparkSession, data_dir: str,
                                    first_day: dt.date = dt.date(2025, 6, 1),
                                    last_day: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    """Daily rows minus those of bookings deleted (either feed) on the given days."""
    days = booking_days(spark, data_dir)
    deletes = read_table(spark, data_dir, "booking_deletes")
    gone = deletes.filter(F.to_date("deleted_at").between(F.lit(first_day), F.lit(last_day)))
    kept = relational.delete_by_keys(days, gone, "booking_id")
    return kept.select("booking_id", "day", "work_hours", "loading", "holiday_flag")


def latest_worker_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest alias rows per worker, ties kept, with the number of tied rows."""
    aliases = read_table(spark, data_dir, "staff_alias").select("worker_id", "staff_id", "update_time").distinct()
    top = relational.latest_with_ties(aliases, "worker_id", "update_time")
    return top.withColumn("tied", F.count(F.lit(1)).over(Window.partitionBy("worker_id"))) \
        .select("worker_id", "staff_id", "update_time", F.col("tied").cast("long"))


# --------------------------------------------------------------------------- enrichment

def partner_codes(roles: DataFrame) -> DataFrame:
    """Distinct non-NULL trimmed partner codes of the engagement roles."""
    return roles.select(F.trim("partner_code").alias("partner_code")).filter(F.col("partner_code").isNotNull()) \
        .distinct()


def partner_fallback_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory staff id per partner code: exact match first, then the fallback rules."""
    roles = read_table(spark, data_dir, "engagement_roles")
    directory = read_table(spark, data_dir, "staff_directory")
    return identity.fallback_key_join(partner_codes(roles), directory)


def lead_intervals(roles: DataFrame) -> DataFrame:
    """Per job, each engagement row with the days it leads: from its period end until the next one.

    On a day, the job's lead is the row with the latest period end on or
    before that day (ties: smallest assignment id); so a row leads from its
    period end (included) to the job's next period end (excluded), the last
    one without end. One to three rows per job, so the window groups are tiny.
    """
    first = roles.groupBy("job_key", "period_end").agg(
        F.min(F.struct("assignment_id", "partner_code", "manager_code")).alias("_r"))
    w = Window.partitionBy("job_key").orderBy("period_end")
    return first.select(F.col("job_key").alias("_job"), F.col("period_end").alias("_from"),
                        F.lead("period_end").over(w).alias("_to"),
                        F.col("_r.partner_code").alias("partner_code"), F.col("_r.manager_code").alias("manager_code"))


def booking_day_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily booking rows widened with the job's partner, manager and the partner's directory id.

    The leads are read as validity intervals per job (one to three per job) and
    widened with the partner's directory id first; the daily rows then join
    them once on the job and the day range. The daily rows are computed once,
    and a job holding a large share of them meets only its few intervals.
    """
    days = booking_days(spark, data_dir).select("booking_id", "day", "job_id")
    roles = read_table(spark, data_dir, "engagement_roles")
    matched = partner_fallback_match(spark, data_dir).select(
        F.col("partner_code").alias("_pc"), F.col("staff_id").alias("partner_staff_id"))
    leads = lead_intervals(roles).join(matched, F.trim(F.col("partner_code")) == F.col("_pc"), "left").drop("_pc")
    on = ((F.col("job_id") == F.col("_job")) & (F.col("day") >= F.col("_from"))
          & (F.col("_to").isNull() | (F.col("day") < F.col("_to"))))
    return days.join(leads, on, "left").select(
        "booking_id", "day", "job_id", "partner_code", "manager_code", "partner_staff_id")
