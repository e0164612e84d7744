"""End-to-end securities job: laws that must hold whatever the exact rows are."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stratum.plans import securities
from stratum.session import work_path

LOG = [*securities.KEYS, "start_dt", "end_dt", "mark", "security_status", "name"]


def bag(df, cols=None):
    return Counter(tuple(r) for r in (df.select(*cols) if cols else df).collect())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def single_run(spark, folder):
    """The state and the log of one run over all drops."""
    state = work_path(spark, "master-whole")
    return state, securities.run_master_job(spark, securities.drops(spark, folder), state)


def test_master_job_in_two_runs_equals_one_run_and_a_rerun_adds_nothing(spark, folder, single_run):
    rows = securities.drops(spark, folder)
    times = sorted(r[0] for r in rows.select("drop_time").distinct().collect())
    early = rows.filter(F.col("drop_time") <= F.lit(times[len(times) // 2]).cast("timestamp_ntz"))
    split, (whole, log) = work_path(spark, "master-split"), single_run
    # a version the first run logged as open may be closed by the second, so logs compare without end_dt
    cols = [c for c in LOG if c != "end_dt"] + ["drop_time"]
    first = bag(securities.run_master_job(spark, early, split), cols)
    second = bag(securities.run_master_job(spark, rows, split), cols)
    once = bag(log, cols)
    assert first + second == once
    assert securities.run_master_job(spark, rows, whole).count() == 0
    version = times[-1].strftime("%Y%m%d%H%M%S")
    for part in ("master", "history", "conformed"):
        a = spark.read.parquet(f"{split}/{part}/{version}")
        b = spark.read.parquet(f"{whole}/{part}/{version}")
        assert bag(a) == bag(b.select(*a.columns)), part


def test_master_job_reads_its_rows_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(name):
        seen.add(1)
        return name

    times = [dt.datetime(2024, 1, day, 9) for day in (1, 2, 3)]
    given = [("Stock", f"T{number}", "Stock", f"{number}", None, "Active", f"name {number}", None, time, time) for time in times for number in range(10)]
    shape = ("sheet string, ticker_symbol string, security_type string, security_id string, party_id string, security_status string, "
             "name string, subscription_ticker string, update_time timestamp_ntz, drop_time timestamp_ntz")
    rows = spark.createDataFrame(given, shape).withColumn("name", counted("name"))
    assert securities.run_master_job(spark, rows, work_path(spark, "master-once")).count() == 10
    assert seen.value == len(given)


def test_a_late_drop_takes_its_place(spark, data_root):
    rows = securities.drops(spark, os.path.join(data_root, "sf0.001"))
    times = sorted(r[0] for r in rows.select("drop_time").distinct().collect())[:3]
    some = lambda kept: rows.filter(F.col("drop_time").isin([F.lit(str(t)).cast("timestamp_ntz") for t in kept]))
    late, whole = work_path(spark, "master-late"), work_path(spark, "master-in-order")
    securities.run_master_job(spark, some([times[0], times[2]]), late)
    securities.run_master_job(spark, some(times), late)
    securities.run_master_job(spark, some(times), whole)
    for part in ("master", "history", "conformed"):
        a, b = (spark.read.parquet(f"{state}/{part}/{times[2]:%Y%m%d%H%M%S}") for state in (late, whole))
        assert bag(a) == bag(b.select(*a.columns)), part


def test_master_job_log_and_list_match_the_batch_jobs(spark, folder, single_run):
    rows = securities.drops(spark, folder)
    state, log = single_run
    assert bag(log, LOG) == bag(securities.security_change_log(spark, folder), LOG)
    version = rows.select(F.max("drop_time")).first()[0].strftime("%Y%m%d%H%M%S")
    conformed = spark.read.parquet(f"{state}/conformed/{version}")
    batch = securities.security_conformed_list(spark, folder)
    assert bag(conformed.select(*batch.columns)) == bag(batch)


def test_conformed_list_doubles_rows_with_a_subscription_ticker(spark, folder):
    rows = securities.drops(spark, folder)
    master = securities.merge_drops(securities.staged_rows(rows))
    with_sub = master.filter(F.col("subscription_ticker").isNotNull() & (F.trim("subscription_ticker") != ""))
    out = securities.security_conformed_list(spark, folder)
    subs = out.filter(F.col("type_code").endswith("_SUB"))
    assert subs.count() == with_sub.count()
    assert bag(subs, ["entity_code", "parent_code"]) == bag(
        with_sub.select(F.trim("subscription_ticker"), "ticker_symbol"))
    assert out.filter(F.col("type_code") == "SCH").count() == out.filter(F.col("type_code") == "SCH").distinct().count()


def test_every_drop_leaves_the_list_as_it_stood(spark, data_root):
    rows = securities.staged_rows(securities.drops(spark, os.path.join(data_root, "sf0.001")))
    lists = securities.master_lists(rows).cache()
    times = sorted(r[0] for r in rows.select("drop_time").distinct().collect())
    for time in (times[0], times[7], times[-1]):
        seen = rows.filter(F.col("drop_time") <= F.lit(time).cast("timestamp_ntz"))
        expected = securities.merge_drops(seen)
        assert bag(lists.filter(F.col("version") == F.lit(time).cast("timestamp_ntz")), expected.columns) == bag(expected)


def test_securities_without_a_type_keep_their_sheets_code(spark, folder):
    untyped = securities.merge_drops(securities.staged_rows(securities.drops(spark, folder))).filter("security_type is null")
    out = securities.security_conformed_list(spark, folder).filter("type_code = 'OTH'")
    assert out.join(untyped, out.entity_code == untyped.ticker_symbol).filter(F.col("sheet").isin(*securities.TYPE_CODES)).count() == 0
