"""Paged API source: retries, and each paging style against recorded responses.

All responses here are made up for the tests and written to a file transport
folder, so no network is used.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import urllib.parse

import pytest

from stratum.sources import api

LOAD = dt.datetime(2026, 1, 1, 6, 0, 0)


def record(folder: str, url: str, body: dict | str) -> None:
    with open(os.path.join(folder, api.url_file_name(url)), "w", encoding="utf-8") as fh:
        fh.write(body if isinstance(body, str) else json.dumps(body))


def page(records, nxt=None, count=None) -> dict:
    d = {"results": records, "__next": nxt}
    if count is not None:
        d["__count"] = str(count)
    return {"d": d}


def test_retries_transient_failures_then_succeeds():
    answers = [(503, "busy"), (-1, ""), (200, "ok")]
    calls = []

    def get(url):
        calls.append(url)
        status, body = answers[len(calls) - 1]
        if status == -1:
            raise ConnectionResetError("reset")
        return status, body

    assert api.fetch_with_retries(get, "u", attempts=4, sleep=lambda s: None) == ("ok", 3)


def test_client_error_fails_at_once_and_server_error_after_four_attempts():
    calls = []

    def not_found(url):
        calls.append(url)
        return 404, "missing"

    with pytest.raises(api.ApiError):
        api.fetch_with_retries(not_found, "u", sleep=lambda s: None)
    assert len(calls) == 1

    calls.clear()

    def broken(url):
        calls.append(url)
        return 500, "boom"

    with pytest.raises(api.ApiError):
        api.fetch_with_retries(broken, "u", attempts=4, sleep=lambda s: None)
    assert len(calls) == 4


def test_offset_paging_reads_every_declared_page_past_empty_ones(spark, tmp_path):
    folder = str(tmp_path)
    base = "https://api.test/Staff?$format=json"
    record(folder, "https://api.test/Staff/$count", "10")
    pages = [[{"userId": "a"}, {"userId": "b"}, {"userId": "c"}], [], [{"userId": "d"}, {"userId": "e"}, {"userId": "f"}], []]
    for k, recs in enumerate(pages):
        record(folder, f"{base}&$skip={k * 3}&$top=3", page(recs, count=len(recs)))
    for together in (1, 10):
        df = api.fetch_pages(spark, LOAD, mode="offset", feed="staff", transport=f"file:{folder}",
                             endpoints=[{"url": base}], page_size=3, pages_per_partition=together)
        rows = sorted(df.select("page_num", "record_count", "attempts").collect())
        assert [tuple(r) for r in rows] == [(0, 3, 1), (1, 0, 1), (2, 3, 1), (3, 0, 1)]
    assert df.select("batch_time").distinct().first()[0] == LOAD


def test_link_paging_follows_each_seed_to_its_end(spark, tmp_path):
    folder = str(tmp_path)
    chain = {"https://api.test/c?s=1": ("https://api.test/c?s=1&p=2", [{"id": 1}]),
             "https://api.test/c?s=1&p=2": (None, [{"id": 2}, {"id": 3}]),
             "https://api.test/c?s=2": (None, [{"id": 4}])}
    for url, (nxt, recs) in chain.items():
        record(folder, url, page(recs, nxt))
    df = api.fetch_pages(spark, LOAD, mode="link", feed="cert", transport=f"file:{folder}",
                         seeds=["https://api.test/c?s=1", "https://api.test/c?s=2"])
    got = sorted((r["request_key"], r["page_num"], r["record_count"]) for r in df.collect())
    assert got == [("https://api.test/c?s=1", 0, 1), ("https://api.test/c?s=1", 1, 2), ("https://api.test/c?s=2", 0, 1)]


def test_link_paging_refuses_a_loop(spark, tmp_path):
    folder = str(tmp_path)
    record(folder, "https://api.test/l?a", page([{"id": 1}], "https://api.test/l?b"))
    record(folder, "https://api.test/l?b", page([{"id": 2}], "https://api.test/l?a"))
    df = api.fetch_pages(spark, LOAD, mode="link", feed="x", transport=f"file:{folder}", seeds=["https://api.test/l?a"])
    with pytest.raises(Exception, match="loop"):
        df.collect()


def q(v: str) -> str:
    return urllib.parse.quote_plus(v, safe="")


def test_keyset_paging_resumes_after_time_and_id_with_filters_kept(spark, tmp_path):
    folder = str(tmp_path)
    template = "https://api.test/b?$filter=kind%20eq%20%27x%27&from={start}&to={end}&after={after_time}&id={after_id}&$top={page_size}"
    # five records, three sharing one time stamp across the page boundary
    recs = [{"modified": "2024-01-01 10:00:00", "id": "1"}, {"modified": "2024-01-01 10:00:00", "id": "2"},
            {"modified": "2024-01-01 10:00:00", "id": "3"}, {"modified": "2024-01-02 00:00:00", "id": "4"},
            {"modified": "2024-01-03 00:00:00", "id": "5"}]
    start, end = "2024-01-01 00:00:00", "2024-02-01 00:00:00"
    cursors = [(start, ""), ("2024-01-01 10:00:00", "2"), ("2024-01-02 00:00:00", "4")]
    for i, (t, k) in enumerate(cursors):
        url = template.format(start=q(start), end=q(end), after_time=q(t), after_id=q(k), page_size=2)
        record(folder, url, page(recs[2 * i:2 * i + 2]))
    df = api.fetch_pages(spark, LOAD, mode="keyset", feed="budget", transport=f"file:{folder}",
                         windows=[[start, end]], url_template=template, time_field="modified", id_field="id",
                         page_size=2)
    pages = sorted((r["page_num"], r["record_count"]) for r in df.collect())
    assert pages == [(0, 2), (1, 2), (2, 1)]
    ids = sorted(r[0] for r in df.selectExpr(
        "explode(from_json(response_data, 'struct<d:struct<results:array<struct<id:string>>>>').d.results.id)").collect())
    assert ids == ["1", "2", "3", "4", "5"]


def test_window_paging_sends_one_request_per_slice(spark, tmp_path):
    folder = str(tmp_path)
    template = "https://api.test/w?from={start}&to={end}"
    windows = [["2024-01-01 00:00:00", "2024-01-31 00:00:00"], ["2024-01-31 00:00:00", "2024-03-01 00:00:00"]]
    for i, (a, b) in enumerate(windows):
        url = template.format(start=urllib.parse.quote_plus(a, safe=""), end=urllib.parse.quote_plus(b, safe=""))
        record(folder, url, page([{"id": i}] * (i + 1)))
    df = api.fetch_pages(spark, LOAD, mode="window", feed="w", transport=f"file:{folder}", windows=windows,
                         url_template=template)
    assert sorted(r["record_count"] for r in df.collect()) == [1, 2]


def test_window_paging_reads_every_page_of_a_slice(spark, tmp_path):
    first, second = "https://api.test/w?from=2024-01-01&to=2024-01-31", "https://api.test/w?more"
    record(str(tmp_path), first, page([{"id": 1}, {"id": 2}], second))
    record(str(tmp_path), second, page([{"id": 3}]))
    df = api.fetch_pages(spark, LOAD, mode="window", feed="w", transport=f"file:{tmp_path}",
                         windows=[["2024-01-01", "2024-01-31"]], url_template="https://api.test/w?from={start}&to={end}")
    got = sorted(df.select("request_key", "page_num", "record_count").collect())
    assert [tuple(r) for r in got] == [("2024-01-01/2024-01-31", 0, 2), ("2024-01-01/2024-01-31", 1, 1)]


def test_missing_slice_fails_the_job(spark, tmp_path):
    df = api.fetch_pages(spark, LOAD, mode="window", feed="w", transport=f"file:{tmp_path}",
                         windows=[["2024-01-01", "2024-01-02"]], url_template="https://api.test/w?f={start}&t={end}",
                         attempts=2, pause=0)
    with pytest.raises(Exception, match="status 404"):
        df.collect()
