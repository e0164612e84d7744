"""Web archives written and read again."""

import base64
import glob
import hashlib

from stratum.llm.warc import read_archives, read_records, write_archives


def test_round_trip_with_revisits(spark, tmp_path):
    pages = [(i, f"http://x/{i}%0A", f"<p>page {i} é</p>" * 50) for i in range(300)] + [(i, None, "same") for i in range(300, 340)]
    pages += [(400, "u\r\nWARC-Type: bad", None), (401, "u", ""), (339, None, "same"), (None, "u", "same"), (500, "u", "x" * 3_000_000)]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), str(tmp_path / "a"), sample_bytes=10_000)
    rows = read_archives(spark, str(tmp_path / "a")).collect()
    assert len(rows) == len(pages)
    largest = {}
    for page_id, _, html in pages:
        largest[html or ""] = max(largest.get(html or "", -1), -1 if page_id is None else page_id)
    expected = []
    for page_id, url, html in pages:
        body = (html or "").encode()
        original = largest[html or ""] == page_id
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        expected.append((page_id, url, "response" if original else "revisit", None if original else largest[html or ""], len(body), digest, body if original else None))
    plain = [(*row[:6], None if row.payload is None else bytes(row.payload)) for row in rows]
    assert sorted(plain, key=str) == sorted(expected, key=str)


def test_small_payloads_are_never_revisits_and_files_stand_alone(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc" * 9), (4, "u", "abc" * 9)], "page_id long, url string, html string")
    write_archives(pages, str(tmp_path / "a"), min_revisit_bytes=10)
    types = {}
    for name in glob.glob(str(tmp_path / "a" / "part-*")):
        with open(name, "rb") as stream:
            types.update({fields["WARC-Record-ID"]: fields["WARC-Type"] for fields, _ in read_records(stream)})
    assert types == {"<urn:page:1>": "response", "<urn:page:2>": "response", "<urn:page:3>": "revisit", "<urn:page:4>": "response"}
    write_archives(pages.limit(0), str(tmp_path / "b"))
    assert read_archives(spark, str(tmp_path / "b")).count() == 0
