"""Copies in slices of a text key, and the revenue mart kept current day by day."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from stratum.plans import copies
from stratum.session import work_path


def bag(df):
    return Counter(map(tuple, df.collect()))


def check_slices(copied, source, key, rows):
    assert bag(copied.select(*source.columns)) == bag(source)
    slices = copied.groupBy("slice").agg(F.count("*").alias("n"), F.min(key).alias("low"), F.max(key).alias("high"), F.countDistinct(key).alias("keys")).orderBy("slice").collect()
    assert [row.slice for row in slices] == list(range(len(slices)))
    assert all(a.high < b.low for a, b in zip(slices, slices[1:]) if a.high is not None)
    assert all(row.n <= 2 * rows or row["keys"] == 1 for row in slices)
    assert len(slices) <= 2 * source.count() / rows + 1


def test_every_row_lands_in_one_slice_of_its_key(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        check_slices(copies.text_key_copy(spark, folder), spark.read.parquet(f"{folder}/role_snapshots.parquet"), "role_id", 5000)


def test_slices_stay_balanced_with_hot_keys(spark):
    sizes = {"a": 3, "A": 40, " b": 9, "é": 7, "z": 100, "中": 8, "": 2} | {f"k{number:03}": number % 8 for number in range(200)}
    source = spark.createDataFrame([(key, number) for key, size in sizes.items() for number in range(size)], "key string, value long")
    check_slices(copies.text_range_copy(source, "key", work_path(spark, "slices"), rows=10), source, "key", 10)
