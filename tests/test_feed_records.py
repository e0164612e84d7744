"""Certificate and education jobs against a plain-Python walk over the raw API pages."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest

from feed_walk import dig, epoch_date, pages_once
from stratum.plans import feeds

EDU_KEYS = ["firstYearAttended", "lastYearAttended", "degree", "isHighest", "school.id", "school.name", "country",
            "degreeDate", "fieldOfStudy"]
HIGHEST = {"True": "Yes", "False": "No"}


def brute_certificates(data_dir: str) -> Counter:
    out = Counter()
    for _, batch_time, results in pages_once(data_dir, "certification"):
        for rec in results:
            pid = dig(rec, "person.id")
            if pid is None or pid == "":
                continue
            certs = rec.get("certificates") or [None]
            for c in certs:
                c = c or {}
                out[(pid, dig(c, "kind.code"), dig(c, "kind.name"), c.get("score"), epoch_date(c.get("issued")),
                     epoch_date(c.get("expires")), batch_time)] += 1
    return out


def as_int(s: str):
    return int(s) if re.fullmatch(r"\s*[+-]?[0-9]+\s*", s) else None


def brute_education(data_dir: str) -> Counter:
    workers, entries = set(), {}
    for _, _, results in pages_once(data_dir, "education"):
        for rec in results:
            uid = rec.get("userId")
            if uid is None or uid == "":
                continue
            workers.add(uid)
            for x in (dig(rec, "educations.results") or []):
                if x is None:
                    continue
                vals = [dig(x, k) for k in EDU_KEYS]
                vals[3] = HIGHEST.get(vals[3], "")
                entries.setdefault(uid, set()).add(tuple("" if v is None else v for v in vals))
    out = Counter()
    for w in workers:
        es = sorted(entries.get(w, ()), key=lambda e: (as_int(e[1]) is None, as_int(e[1]) or 0, e))
        out[(w, *[",".join(e[i] for e in es) for i in range(len(EDU_KEYS))])] += 1
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_certification_rows_match_a_walk_of_the_pages(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = Counter(tuple(r) for r in feeds.certification_ingest(spark, d).collect())
    assert got == brute_certificates(d)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_education_summary_matches_a_walk_of_the_pages(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = Counter(tuple(r) for r in feeds.education_summary(spark, d).collect())
    assert got == brute_education(d)
