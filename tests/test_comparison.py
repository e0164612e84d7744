"""Comparison of large tables by range checksums against a comparison of all rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from stratum.operators import comparison

COLUMNS = ["key", "name", "note"]
SCHEMA = "key int, name string, note string"


def only_on_one_side(left: list[tuple], right: list[tuple]) -> set[tuple]:
    return {("left_only", *row) for row in set(left) - set(right)} | {("right_only", *row) for row in set(right) - set(left)}


@pytest.mark.parametrize("few_rows", [0, 1_000_000])
def test_same_rows_as_comparing_all(spark, few_rows):
    rng = random.Random(5)
    def value():
        return rng.choice([None, "", " ", "a", "A"])
    left = [(rng.choice([None, 1, 2, 3]), value(), value()) for _ in range(60)]
    right = rng.sample(left, 45) + [(rng.choice([None, 1, 4]), value(), value()) for _ in range(10)]
    got = comparison.large_table_diff(spark.createDataFrame(left, SCHEMA), spark.createDataFrame(right, SCHEMA), COLUMNS, few_rows=few_rows)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, only_on_one_side(left, right)))


def test_a_null_that_moves_to_the_next_column_is_found(spark):
    left, right = [(1, "a", None)], [(1, None, "a")]
    got = comparison.large_table_diff(spark.createDataFrame(left, SCHEMA), spark.createDataFrame(right, SCHEMA), COLUMNS)
    assert set(map(tuple, got.collect())) == only_on_one_side(left, right)


def test_empty_tables(spark):
    none, one = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "a", "b")], SCHEMA)
    assert comparison.large_table_diff(none, none, COLUMNS).count() == 0
    assert [tuple(r) for r in comparison.large_table_diff(none, one, COLUMNS).collect()] == [("right_only", 1, "a", "b")]


def test_only_ranges_that_differ_are_compared(spark):
    """Three changed rows of 200,000, under one key and with a wider key type in the copy."""
    table = spark.range(200_000).select(F.lit(7).alias("key"), F.col("id").cast("string").alias("name"), F.lit("x").alias("note"))
    changed = F.when(F.col("name").isin("5", "70000", "199999"), F.lit("y")).otherwise(F.col("note"))
    copy = table.withColumn("note", changed).withColumn("key", F.col("key").cast("long"))
    assert comparison.rows_in_differing_ranges(table, copy, COLUMNS, few_rows=0).count() < 50
    diff = comparison.large_table_diff(table, copy, COLUMNS, few_rows=0)
    assert sorted((r.side, r.name, r.note) for r in diff.collect()) == sorted(
        (side, name, note) for side, note in (("left_only", "x"), ("right_only", "y")) for name in ("5", "70000", "199999"))
