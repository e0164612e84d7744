"""Tables that jobs keep between runs: each run's report, and what is stored at the end."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from stratum.plans import bookings, staff


def bag(df):
    return Counter(map(tuple, df.collect()))


def test_planned_and_charged_hours_add_up(spark, sf001):
    both = bookings.job_hours_plan_actual(spark, sf001).agg(F.sum("planned_hours"), F.sum("actual_hours")).first()
    planned = bookings.booking_days(spark, sf001).agg(F.sum("work_hours")).first()[0]
    lines = spark.read.parquet(f"{sf001}/finance_entries.parquet").filter("ledger = 'revenue' and exclusion_key is null")
    assert abs(both[0] - planned) < 1e-3 and both[1] == lines.agg(F.sum("hours")).first()[0]


def test_cost_centres_count_each_person_and_hour_once(spark, sf001):
    months = staff.cost_centre_utilization(spark, sf001)
    members = staff.cost_centre_members(spark, sf001)
    assert months.filter("month = date'2024-01-01'").agg(F.sum("people")).first()[0] == members.count()
    days = bookings.booking_days(spark, sf001)
    booked = days.join(members, days.resolved_staff_id == members.staff_id, "left_semi").agg(F.sum("work_hours")).first()[0]
    assert abs(months.agg(F.sum("work_hours")).first()[0] - booked) < 1e-3
    one = months.filter("month = date'2024-02-01'").agg(F.sum("available_hours")).first()[0]
    calendar = {(r.work_date, r.country_code) for r in spark.read.parquet(f"{sf001}/work_calendar.parquet").collect() if r.date_status in ("H", "S")}
    february = [dt.date(2024, 2, 1) + dt.timedelta(days=n) for n in range(29)]
    assert one == 8 * sum((day, m.country_code) not in calendar and (m.term_date is None or day <= m.term_date)
                          for m in members.collect() for day in february)
