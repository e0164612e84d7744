"""Bookings of people who leave before the booked work ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.plans.bookings import booking_days, current_bookings
from stratum.sources.tables import read_table
from stratum.streaming.bookings import current_view


def days_after_leaving(days: DataFrame, directory: DataFrame) -> DataFrame:
    """One row per booking with days after its person's leaving date: those days' span and hours."""
    left = directory.filter(F.col("term_date").isNotNull()).select("staff_id", "term_date")
    late = days.join(left, F.col("resolved_staff_id") == F.col("staff_id")).filter(F.col("day") > F.col("term_date"))
    return late.groupBy("booking_id", "staff_id", "job_id", "term_date").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.coalesce(F.sum("work_hours"), F.lit(0.0)).alias("work_hours"))


def leaver_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bookings that still plan days after the person's leaving date, so that they can be reassigned.

    Deleted bookings don't count, and the leaving date itself is still a day of work.
    """
    deletions = read_table(spark, data_dir, "booking_deletes").groupBy("booking_id").agg(F.max("deleted_at").alias("deleted_at"))
    standing = current_view(current_bookings(read_table(spark, data_dir, "booking_feed")), deletions).select("booking_id")
    days = booking_days(spark, data_dir).join(standing, "booking_id", "left_semi")
    return days_after_leaving(days, read_table(spark, data_dir, "staff_directory"))
