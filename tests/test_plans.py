"""Plan shape of every batch job: no Cartesian products, no Python per row, no single-task window over big data."""

from __future__ import annotations

import re

import pytest
CARTESIAN = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin")
PYTHON = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|MapInArrow")
# Unpartitioned windows are allowed only over frames of one row per partition or per snapshot date.
SMALL_ORDER = ("_pid", "snapshot_date")


def physical(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def single_task_windows(lines: list[str]) -> list[str]:
    bad = []
    for i, line in enumerate(lines):
        if not re.search(r"\bWindow \[", line):
            continue
        below = next((m for m in lines[i + 1:i + 6] if "Exchange" in m), "")
        if "SinglePartition" in below:
            spec = re.search(r"windowspecdefinition\((\w+)", line)
            if not spec or not spec.group(1).startswith(SMALL_ORDER):
                bad.append(line.strip())
    return bad


def test_the_window_check_catches_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(1000).withColumn("n", F.row_number().over(Window.orderBy("id")))
    assert single_task_windows(physical(df)) != []
