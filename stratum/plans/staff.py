"""Staff jobs: events with forced values for hires, cost centres of staff groups, and a directory's two copies compared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions import dates, text
from stratum.operators import comparison, quality, shaping
from stratum.plans.bookings import booking_days
from stratum.session import ensure_checkpoint_dir, work_path
from stratum.sources.tables import read_table, stored

#: Event reasons that start an employment, and the values that such an event always has.
HIRE_REASONS = ("Hire", "Rehire", "Add International Assignment", "Start Contingent Worker")
HIRE_VALUES = {"status": "True", "end_date": "1/1/0001 12:00:00 AM"}

#: Territory labels that load under a shorter name.
TERRITORIES = {"Hong Kong, China": "Hong Kong", "Macao, China": "Macao", "Taiwan, China": "Taiwan"}
EVENT_REQUIRED = ("worker_id", "event_reason", "effective_date", "business_title")

DIRECTORY_COPY = {
    "StaffID": "staff_id", "CountryCode": "country_code", "LeavingDate": "term_date",
    "FullName": "staff_name", "JobTitle": "job_title", "HasLeft": "term_flag",
}


def hire_event_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff events, those of the hire reasons with an active status and an open end date."""
    events = read_table(spark, data_dir, "hr_events").select(
        "event_id", "worker_id", "event_reason", "status", "effective_date", "end_date", "loaded")
    return shaping.override_when(events, F.col("event_reason").isin(*HIRE_REASONS), HIRE_VALUES)


def checked_events(events: DataFrame) -> DataFrame:
    """Staff events as they load, with the lists of their blank and over-long fields."""
    blank = quality.check_required(events, EVENT_REQUIRED)
    texts = [name for name, kind in events.dtypes if kind == "string"]
    clean = {c: F.coalesce(F.col(c), F.lit("")) for c in texts}
    clean |= {c: dates.parse_date_list(c) for c in ("effective_date", "end_date", "issued_dates")}
    clean |= {c: text.recode(clean[c], TERRITORIES, pass_unknown=True) for c in ("nationality", "home_territory", "host_territory")}
    forced = shaping.override_when(blank.withColumns(clean), F.col("event_reason").isin(*HIRE_REASONS), HIRE_VALUES)
    return quality.check_length(forced, texts)


def staff_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned event table: date lists and territories in display form, hires forced active and open.

    Events with text of more than 256 characters are removed. They, and events with blank
    required fields, are stored as exceptions.
    """
    path = work_path(spark, "staff_event_ingest")
    events = read_table(spark, data_dir, "hr_events")
    checked = stored(checked_events(events), f"{path}/checked")
    found = quality.quarantine(checked, {"Field_Null_Value": "blank_fields", "Field_Length_Excess": "long_fields"}, events.columns,
                               F.col("worker_id"), F.to_date("loaded"), "staff_event", keep=["event_id"])
    stored(found, f"{path}/exceptions", "append")
    return stored(checked.filter("long_fields = ''").select(*events.columns), f"{path}/events", "append")


def cost_centre_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person of a staff group with the group's cost centre code; of several groups, the smallest id counts."""
    codes = cost_centre_codes(spark, data_dir).select("group_id", "cost_centre_code")
    groups = read_table(spark, data_dir, "org_groups").select("group_id", F.explode("member_ids").alias("staff_id"))
    first = groups.groupBy("staff_id").agg(F.min("group_id").alias("group_id"))
    people = read_table(spark, data_dir, "staff_directory").select("staff_id", "country_code", "term_date").dropDuplicates(["staff_id"])
    return people.join(first, "staff_id").join(codes.dropDuplicates(["group_id"]), "group_id")


def cost_centre_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booked against available working hours per cost centre and month.

    A person has eight hours a day until they leave, but for the days that their country's
    calendar marks as a holiday or rest day.
    """
    ensure_checkpoint_dir(spark)
    booked = booking_days(spark, data_dir).groupBy(F.col("resolved_staff_id").alias("staff_id"), F.trunc("day", "month").alias("month")) \
        .agg(F.sum("work_hours").alias("hours")).checkpoint()
    months = booked.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    first, last = months.first()
    members = cost_centre_members(spark, data_dir)

    free = read_table(spark, data_dir, "work_calendar").filter(F.col("date_status").isin("H", "S")).groupBy(
        "country_code", F.trunc("work_date", "month").alias("month")).agg(F.collect_set("work_date").alias("free"))
    alike = members.groupBy("cost_centre_code", "country_code", "term_date").agg(F.count(F.lit(1)).alias("people"))
    span = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month"))
    monthly = alike.withColumn("month", F.explode(span)).join(free, ["country_code", "month"], "left")
    until = F.least(F.last_day("month"), "term_date")  # least() skips a missing leaving date
    off = F.size(F.filter(F.coalesce("free", F.array().cast("array<date>")), lambda day: day <= until))
    available = monthly.select("cost_centre_code", "month", "people", (
        F.col("people") * 8 * F.greatest(F.datediff(until, "month") + 1 - off, F.lit(0))).alias("available"))

    hours = booked.join(members, "staff_id").select("cost_centre_code", "month", "hours")
    both = available.unionByName(hours, allowMissingColumns=True).groupBy("cost_centre_code", "month").agg(
        F.sum("people").alias("people"), F.coalesce(F.sum("hours").cast("double"), F.lit(0.0)).alias("work_hours"),
        F.sum("available").alias("available_hours"))
    return both.withColumn("utilization", F.col("work_hours") / F.nullif("available_hours", F.lit(0)))


def cost_centre_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staff group's cost centre: the first word of its name with its code, and the name from the fifth character."""
    first_word = F.substring_index("group_name", " ", 1)
    return read_table(spark, data_dir, "org_groups").select(
        "group_id", "group_code", "group_name",
        F.concat(first_word, "group_code").alias("cost_centre_code"), F.expr("substring(group_name, 5)").alias("cost_centre"))


def table_copy_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows found in only one of the staff directory and its copy under other column names."""
    columns = list(DIRECTORY_COPY.values())
    diff = comparison.large_table_diff(
        read_table(spark, data_dir, "staff_directory"), read_table(spark, data_dir, "renamed_copies"), columns, DIRECTORY_COPY)
    return diff.select("side", *columns)
