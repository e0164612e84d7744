"""Shaping, nested-record and join helpers on small hand-built rows, odd rows included."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.functions import nested
from stratum.operators import relational


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("bin_width,max_bins", [(None, 64), (30, 64), (2, 64), (2, 1), (1, 0)])
def test_interval_join_inclusive_ends_multiple_and_no_match(spark, bin_width, max_bins):
    points = spark.createDataFrame([("J1", "W1", dt.date(2024, 1, 1)), ("J1", "W1", dt.date(2024, 1, 5)),
                                    ("J1", "W2", dt.date(2024, 1, 3)), (None, "W1", dt.date(2024, 1, 1))],
                                   "job string, worker string, day date")
    ranges = spark.createDataFrame([("J1", "W1", 10, dt.date(2024, 1, 1), dt.date(2024, 1, 5)),
                                    ("J1", "W1", 11, dt.date(2024, 1, 5), dt.date(2024, 1, 9)),
                                    (None, "W1", 12, dt.date(2024, 1, 1), dt.date(2024, 1, 9))],
                                   "job string, worker string, res int, s date, e date")
    out = relational.interval_join(points, ranges, ["job", "worker"], "day", "s", "e", bin_width, max_bins)
    out = out.select("job", "worker", "day", "res")
    assert rows(out) == Counter([("J1", "W1", dt.date(2024, 1, 1), 10), ("J1", "W1", dt.date(2024, 1, 5), 10),
                                 ("J1", "W1", dt.date(2024, 1, 5), 11), ("J1", "W2", dt.date(2024, 1, 3), None),
                                 (None, "W1", dt.date(2024, 1, 1), None)])


def test_backfill_columns_looks_up_distinct_keys_without_multiplying(spark):
    df = spark.createDataFrame([(1, "P1", None), (2, "P1", "kept"), (3, "P2", None), (4, None, None)],
                               "id int, partner string, name string")
    lookup = spark.createDataFrame([(" P1", "Ann", "E1"), ("P1", "Ann", "E1"), ("P1", "Bob", "E2")],
                                   "code string, name string, email string")
    out = relational.backfill_columns(df, lookup, "partner", ["name", "email"], lookup_keys=[F.trim("code")])
    assert out.count() == 4
    assert rows(out.select("id", "name", "email")) == Counter(
        [(1, "Bob", "E2"), (2, "kept", "E2"), (3, None, None), (4, None, None)])


def test_ordered_concat_keeps_slots_in_one_order(spark):
    df = spark.createDataFrame([("W1", 2010, "BSc", None), ("W1", 2005, None, "Uni A"), ("W1", None, "PhD", "C"),
                                ("W2", 2001, "MA", "B")], "w string, y int, degree string, school string")
    out = relational.ordered_concat(df, "w", [F.col("y").isNull(), F.col("y")], ["degree", "school"])
    assert rows(out) == Counter([("W1", ",BSc,PhD", "Uni A,,C"), ("W2", "MA", "B")])


def test_flatten_records_spreads_nested_objects_and_drops_envelopes(spark):
    pages = [(1, json.dumps({"d": {"results": [{"a": "1", "b": {"c": "x", "e": None}}, {"a": "2"}],
                                   "__next": "u"}})),
             (2, json.dumps({"d": {"results": []}})), (3, json.dumps({"d": None}))]
    df = spark.createDataFrame(pages, "page int, body string")
    out = nested.flatten_records(df, "body", "struct<a:string,b:struct<c:string,e:string>>", ["d", "results"],
                                 keep=["page"], position_col="pos")
    assert out.columns == ["page", "pos", "a", "b_c", "b_e"]
    assert rows(out) == Counter([(1, 1, "1", "x", None), (1, 2, "2", None, None)])


def test_explode_children_and_extract_paths(spark):
    schema = "person struct<id:string>, certs array<struct<kind:struct<labels:array<struct<name:string>>>>>"
    df = spark.createDataFrame([({"id": "P1"}, [{"kind": {"labels": [{"name": "CPA"}]}}, {"kind": None}]),
                                ({"id": "P2"}, []), ({"id": ""}, [{"kind": None}]), (None, None),
                                ({"id": "P3"}, None)], schema)
    kids = nested.explode_children(df, "person.id", "certs", "c", key_col="person_id")
    out = kids.select("person_id", *nested.extract_paths({"label": "kind.labels[0].name"}, F.col("c")))
    assert rows(out) == Counter([("P1", "CPA"), ("P1", None), ("P2", None), ("P3", None)])
