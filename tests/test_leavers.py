"""Bookings after a leaving date, against a walk over the daily rows."""

from __future__ import annotations

from stratum.plans import bookings, leavers
from stratum.streaming.bookings import booking_stream_upsert


def test_days_after_the_leaving_date_are_listed_per_booking(spark, sf001):
    left = {row.staff_id: row.term_date for row in spark.read.parquet(f"{sf001}/staff_directory.parquet").collect() if row.term_date}
    standing = {row.booking_id for row in booking_stream_upsert(spark, sf001).select("booking_id").collect()}
    expected = {}
    for row in bookings.booking_days(spark, sf001).collect():
        leaving = left.get(row.resolved_staff_id)
        if row.booking_id in standing and leaving and row.day > leaving:
            days = expected.setdefault((row.booking_id, row.resolved_staff_id, row.job_id, leaving), [])
            days.append((row.day, row.work_hours or 0.0))
    found = leavers.leaver_bookings(spark, sf001)
    assert found.columns == ["booking_id", "staff_id", "job_id", "term_date", "first_day", "last_day", "work_hours"]
    rows = found.collect()
    assert len(rows) == len(expected) > 0
    for row in rows:
        days = expected[tuple(row[:4])]
        assert (row.first_day, row.last_day) == (min(days)[0], max(days)[0]) and abs(row.work_hours - sum(hours for _, hours in days)) < 1e-6
