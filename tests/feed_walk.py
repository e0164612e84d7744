"""Plain-Python walk over the raw API pages, used to check the feed jobs independently of Spark."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pandas as pd

DISPLAY = "%m/%d/%Y %I:%M:%S %p"
ISO = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?[0-9]*"
                 r"(?:Z|[+-][0-9]{2}:?[0-9]{2})?$")


def pages_once(data_dir: str, feed: str):
    """(page_id, batch_time, records) per page in load order; a refetched identical page counts once."""
    p = pd.read_parquet(os.path.join(data_dir, "feed_pages.parquet"))
    p = p[p["feed"] == feed].sort_values(["batch_time", "page_id"])
    p = p.drop_duplicates(["feed", "query_url", "response_data"], keep="first")
    for r in p.itertuples():
        body = json.loads(r.response_data)
        results = ((body or {}).get("d") or {}).get("results") or []
        yield int(r.page_id), r.batch_time.to_pydatetime(), results


def display(t: dt.datetime, shift: int) -> str:
    return (t + dt.timedelta(hours=shift)).strftime(DISPLAY)


def mixed_date(v, shift: int = 8) -> str:
    """ISO date-time when longer than 18 characters, a bare year at noon on 1 January, else ''."""
    if v is None:
        return ""
    if len(v) > 18:
        m = ISO.match(v)
        if not m:
            return ""
        try:
            t = dt.datetime(*[int(m.group(i)) for i in range(1, 7)])
        except ValueError:
            return ""
        return display(t, shift)
    if len(v) == 4 and re.fullmatch(r"[0-9]{4}", v) and int(v) > 0:
        return display(dt.datetime(int(v), 1, 1, 12), shift)
    return ""


def epoch_date(v, shift: int = 8):
    if v is None:
        return None
    m = re.search(r"[0-9]+", v)
    if not m or len(m.group()) not in (10, 13):
        return None
    secs = int(m.group()) if len(m.group()) == 10 else int(m.group()) // 1000
    return display(dt.datetime(1970, 1, 1) + dt.timedelta(seconds=secs), shift)


def dig(obj, path: str):
    for k in path.split("."):
        if not isinstance(obj, dict):
            return None
        obj = obj.get(k)
    return obj
