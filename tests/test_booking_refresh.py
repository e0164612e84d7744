"""Booking days kept up to date by change, and their publishing by key."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from contextlib import closing
from decimal import Decimal

import pytest

from stratum.plans import bookings
from stratum.session import work_path
from stratum.sources import serving


def bag(df):
    return Counter(map(tuple, df.collect()))


def expected_days(feed, lookups):
    resolved = bookings.identity.resolve_identity(bookings.current_bookings(feed), lookups["staff_directory"], lookups["staff_alias"])
    return bag(bookings.utilization_days(resolved, lookups["work_calendar"]).select(*bookings.DAY_COLUMNS))


def test_published_values_keep_their_types(spark):
    shape = "id long, day date, seen timestamp, local timestamp_ntz, hours decimal(6,2), done boolean, share double"
    when = dt.datetime(2025, 1, 2, 3, 4, 5, 678)
    rows = spark.createDataFrame([(1, when.date(), when, when, Decimal("1.50"), True, 0.25), (2, *[None] * 6)], shape)
    folder = work_path(spark, "typed")
    serving.publish_rows(rows, folder, "typed", ["id"], "first", shards=2)
    assert bag(serving.published_rows(spark, folder, "typed", rows.schema, shards=2)) == bag(rows)


def test_publishes_replace_and_delete_by_key_and_count_once(spark):
    shape = "id long, day date, hours decimal(6,2), note string, removed boolean"
    day = dt.date(2025, 1, 1)
    folder = work_path(spark, "serving")

    def send(rows, name):
        serving.publish_rows(spark.createDataFrame(rows, shape), folder, "hours", ["id", "day"], name, page_size=2, shards=3)

    def held():
        found = serving.published_rows(spark, folder, "hours", spark.createDataFrame([], shape).drop("removed").schema, shards=3)
        return sorted((row.id, None if row.hours is None else float(row.hours), row.note) for row in found.collect())

    send([(number, day, None if number == 3 else Decimal("1.5"), "it's", False) for number in range(9)], "first")
    assert held() == [(number, None if number == 3 else 1.5, "it's") for number in range(9)]
    send([(1, day, Decimal(2), None, False), (2, day, None, None, True), (20, day, Decimal(0), "new", False)], "second")
    after = [(0, 1.5, "it's"), (1, 2.0, None), *((number, None if number == 3 else 1.5, "it's") for number in range(3, 9)), (20, 0.0, "new")]
    assert held() == after
    send([(number, day, None if number == 3 else Decimal("1.5"), "it's", False) for number in range(9)], "first")  # sent again: already counted
    assert held() == after
    pages = []
    for shard in range(3):
        with closing(serving.connect(serving.local_path(folder), shard)) as database:
            pages += database.execute("select row_count from published_pages where publish = 'first'").fetchall()
    assert sum(size for size, in pages) == 9 and max(size for size, in pages) == 2
