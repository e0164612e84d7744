"""Staff feed jobs (clean table, required and length checks, quarantine, replay) against a plain-Python walk."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feed_walk import mixed_date, pages_once
from stratum.plans import feeds
from stratum.session import work_path

TEXT = {"user_id": "userId", "person_id": "personIdExternal", "first_name": "firstName", "last_name": "lastName",
        "nationality": "nationality", "passport_id": "passportId", "cost_center_code": "costCenterCode",
        "coach_descriptor": "coachDescriptor"}
COLUMNS = ["user_id", "person_id", "first_name", "last_name", "hire_date", "original_start_date", "nationality",
           "passport_id", "cost_center_code", "coach_descriptor", "status", "contingent", "load_time"]
REQUIRED = [("user_id", "userId"), ("person_id", "personIdExternal"), ("hire_date", "hireDate"),
            ("cost_center_code", "costCenterCode"), ("nationality", "nationality")]
LIMITS = {"passport_id": 512, "coach_descriptor": 1024}
EXEMPT = {"first_name", "last_name"}


def walk(data_dir: str):
    """(page_id, position, batch_time, cleaned row dict, blank names, long names) per staff record."""
    for page_id, batch_time, results in pages_once(data_dir, "staff"):
        for pos, rec in enumerate(results, start=1):
            row = {c: rec.get(k) or "" for c, k in TEXT.items()}
            row["hire_date"] = mixed_date(rec.get("hireDate"))
            row["original_start_date"] = mixed_date(rec.get("originalStartDate"))
            row["status"] = {"A": "Active", "I": "Inactive"}.get(rec.get("emplStatus"), "")
            row["contingent"] = {"Y": "Yes", "N": "No"}.get(rec.get("isContingentWorker"), "")
            row["load_time"] = batch_time
            blank = [c for c, k in REQUIRED if rec.get(k) in (None, "")]
            long = [c for c in COLUMNS[:-1] if c not in EXEMPT and len(row[c]) > LIMITS.get(c, 256)]
            yield page_id, pos, batch_time, row, blank, long


def loaded(data_dir: str, day: dt.date | None = None) -> Counter:
    return Counter(tuple(r[c] for c in COLUMNS) for _, _, t, r, _, long in walk(data_dir)
                   if not long and (day is None or t.date() == day))


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_clean_staff_table_matches_the_walk(spark, folder):
    got = Counter(tuple(r) for r in feeds.staff_feed_ingest(spark, folder).collect())
    assert got == loaded(folder)


def test_required_and_length_checks_match_the_walk(spark, folder):
    req = Counter(tuple(r) for r in feeds.staff_required_check(spark, folder).collect())
    assert req == Counter((p, i, r["user_id"], ",".join(b)) for p, i, _, r, b, _ in walk(folder) if b)
    lng = Counter(tuple(r) for r in feeds.staff_length_check(spark, folder).collect())
    assert lng == Counter((p, i, r["user_id"], ",".join(n)) for p, i, _, r, _, n in walk(folder) if n)


def test_quarantine_has_one_exception_per_record_and_rule(spark, folder):
    got = {}
    for r in feeds.staff_quarantine(spark, folder).collect():
        data = json.loads(r["exception_data"])
        key = (r["page_id"], r["position"], r["exception_type"])
        assert key not in got
        got[key] = (r["unique_code"], r["create_date"], r["api_name"], r["exception_field"], data)
    want = {}
    for p, i, t, row, blank, long in walk(folder):
        for kind, names in (("Field_Null_Value", blank), ("Field_Length_Excess", long)):
            if names:
                want[(p, i, kind)] = (row["user_id"], t.date(), "staff", ",".join(names), row)
    assert set(got) == set(want)
    for k, (code, day, api, fields, data) in got.items():
        w_code, w_day, w_api, w_fields, row = want[k]
        assert (code, day, api, fields) == (w_code, w_day, w_api, w_fields)
        assert {c: data.get(c) for c in COLUMNS[:-1]} == {c: row[c] for c in COLUMNS[:-1]}
        assert dt.datetime.fromisoformat(data["load_time"]).replace(tzinfo=None) == row["load_time"]


def test_replay_of_a_day_equals_the_load_restricted_to_that_day(spark, folder):
    pages = feeds.feed_pages(spark, folder, "staff")
    day = pages.select(F.max(F.to_date("batch_time"))).first()[0]
    got = Counter(tuple(r) for r in feeds.replay_staff_load(spark, folder).collect())
    assert got == loaded(folder, day)
    first_day = pages.select(F.min(F.to_date("batch_time"))).first()[0]
    got_first = Counter(tuple(r) for r in feeds.replay_staff_load(spark, folder, first_day).collect())
    assert got_first == loaded(folder, first_day) and sum(got_first.values()) > 0


def test_staff_load_writes_archives_clean_rows_and_exceptions(spark, data_root):
    from stratum.session import work_path

    d = os.path.join(data_root, "sf0.01")
    root = work_path(spark, "staff-load-test")
    feeds.load_staff(spark, d, f"{root}/clean", f"{root}/exceptions", f"{root}/pages", f"{root}/records")
    clean = spark.read.parquet(f"{root}/clean")
    assert Counter(tuple(r) for r in clean.collect()) == loaded(d)
    ex = spark.read.parquet(f"{root}/exceptions")
    assert ex.count() == feeds.staff_quarantine(spark, d).count()
    staff_pages = feeds.feed_pages(spark, d, "staff")
    assert spark.read.parquet(f"{root}/pages").count() == staff_pages.count()
    records = spark.read.parquet(f"{root}/records")
    assert records.count() == feeds.archive_records(staff_pages).count()


def test_ingest_feed_runs_any_spec_on_hand_built_pages(spark):
    # made-up termination records for the test
    recs1 = [{"userId": "U1", "endDate": "2024-03-01T00:00:00.000", "reason": "R", "note": "x" * 30},
             {"userId": "", "endDate": "2024", "reason": "V", "note": "ok"}]
    recs2 = [{"userId": "U3", "endDate": None, "reason": "?", "note": None}]
    body = lambda rs: json.dumps({"d": {"results": rs, "__count": str(len(rs)), "__next": None}})
    t1, t2 = dt.datetime(2024, 5, 1, 6), dt.datetime(2024, 5, 2, 6)
    pages = spark.createDataFrame(
        [(1, "termination", t1, 1, "u/1", 2, body(recs1)), (2, "termination", t1, 2, "u/2", 1, body(recs2)),
         (3, "termination", t2, 1, "u/1", 2, body(recs1)), (4, "staff", t1, 1, "s/1", 0, body([]))],
        "page_id long, feed string, batch_time timestamp_ntz, page_num int, query_url string, object_count int, "
        "response_data string")
    spec = feeds.FeedSpec(
        feed="termination", fields={"userId": "user_id", "endDate": "end_raw", "reason": "reason_raw", "note": "note"},
        columns=["user_id", "end_date", "reason", "note", "load_time"], text=["user_id", "note"],
        dates={"end_date": "end_raw"}, recodes={"reason": ("reason_raw", {"R": "Resigned", "V": "Retired"})},
        required={"user_id": "user_id", "end_date": "end_raw"}, length_default=25)
    checked = feeds.ingest_feed(pages, spec)
    got = {(r["page_id"], r["position"]): (r["blank_fields"], r["long_fields"]) for r in checked.collect()}
    assert got == {(1, 1): ("", "note"), (1, 2): ("user_id", ""), (2, 1): ("end_date", "")}
    assert Counter(tuple(r) for r in feeds.loadable(checked, spec).collect()) == Counter(
        [("", "01/01/2024 08:00:00 PM", "Retired", "ok", t1), ("U3", "", "", "", t1)])
    ex = feeds.feed_exceptions(checked, spec)
    assert Counter((r["page_id"], r["position"], r["exception_type"], r["api_name"]) for r in ex.collect()) == Counter(
        [(1, 1, "Field_Length_Excess", "termination"), (1, 2, "Field_Null_Value", "termination"),
         (2, 1, "Field_Null_Value", "termination")])


def test_page_archive_replays_the_same_load(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    pages = feeds.feed_pages(spark, d)
    back = feeds.pages_from_archive(feeds.archive_pages(pages))
    pairs = back.select("page_id", "response_data").exceptAll(pages.select("page_id", "response_data"))
    assert pairs.count() == 0 and back.count() == pages.count()
    day = pages.filter("feed = 'staff'").select(F.max(F.to_date("batch_time"))).first()[0]
    replayed = feeds.staff_loadable(feeds.staff_checked(back.filter(F.to_date("batch_time") == day)))
    assert Counter(tuple(r) for r in replayed.collect()) == loaded(d, day)


def test_a_later_load_leaves_the_archived_days_of_earlier_ones(spark, data_root):
    pages = feeds.archive_pages(feeds.feed_pages(spark, os.path.join(data_root, "sf0.01"), "staff"))
    path = work_path(spark, "archive-days")
    last = pages.select(F.max(F.to_date("create_time"))).first()[0]
    feeds.write_by_load_date(pages.filter(F.to_date("create_time") < F.lit(last)), "create_time", path)
    before = Counter(spark.read.parquet(path).inputFiles())
    feeds.write_by_load_date(pages.filter(F.to_date("create_time") == F.lit(last)), "create_time", path)
    after = Counter(spark.read.parquet(path).inputFiles())
    assert before < after and len(after) == pages.select(F.to_date("create_time")).distinct().count()
    assert spark.read.parquet(path).count() == pages.count()
