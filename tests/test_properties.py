"""Laws of the jobs that no single SQL statement states: history shape, exact-once copies, round trips."""

from __future__ import annotations

import datetime as dt
import json
import re

import pandas as pd
import pytest
from stratum.plans import copies


def _records_brute_force(path: str) -> pd.DataFrame:
    pages = pd.read_parquet(path)
    rows = []
    for p in pages.itertuples():
        res = (json.loads(p.response_data).get("d") or {}).get("results") or []
        for i, rec in enumerate(res, 1):
            key = None
            if isinstance(rec, dict):
                key = (rec.get("person") or {}).get("id") if p.feed == "certification" and isinstance(
                    rec.get("person"), dict) else rec.get("userId") if p.feed != "certification" else None
            rows.append((p.feed, p.page_id, p.batch_time, i, json.dumps(rec, sort_keys=True),
                         "key is null" if key in (None, "") else None))
    out = pd.DataFrame(rows, columns=["feed", "page_id", "batch_time", "position", "rec", "comment"])
    out = out.sort_values(["feed", "batch_time", "page_id", "position"])
    out["record_id"] = out.groupby("feed").cumcount() + 1
    return out


def test_table_diff_renames_matches_nulls_and_ignores_repeats(spark):
    from stratum.operators import quality

    a = spark.createDataFrame([("CN", "SH", None), ("CN", "SH", None), ("HK", "HK1", "x")], "c string, o string, g string")
    b = spark.createDataFrame([("CN", "SH", None), ("MO", "M1", "y")], "Country string, Office string, Grp string")
    out = quality.table_diff(a, b, ["c", "o", "g"], {"Country": "c", "Office": "o", "Grp": "g"})
    assert sorted(tuple(r) for r in out.collect()) == [("left_only", "HK", "HK1", "x"), ("right_only", "MO", "M1", "y")]
