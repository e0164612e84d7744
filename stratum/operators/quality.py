"""Data-quality checks and reconciliation, returning findings as DataFrames.

Checks never drop input silently: a required-field finding leaves the row in
the load, a length finding removes it from the load and reports it, and both
kinds become exception records through ``quarantine``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators.relational import outer_join_indicator


def _join_names(flags: Sequence[tuple[str, Column]]) -> Column:
    """Comma-joined names whose flag is true, in the given order ('' when none)."""
    return F.concat_ws(",", F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in flags])))


def check_required(df: DataFrame, cols: Sequence[str], out_col: str = "blank_fields") -> DataFrame:
    """Add the comma list of required columns that are NULL or empty (spaces are not blank)."""
    return df.withColumn(out_col, _join_names([(c, F.col(c).isNull() | (F.col(c) == "")) for c in cols]))


def check_length(df: DataFrame, cols: Sequence[str], default: int = 256, limits: Mapping[str, int] | None = None,
                 exempt: Sequence[str] = (), out_col: str = "long_fields") -> DataFrame:
    """Add the comma list of columns longer than their limit, in column order.

    Lengths are in characters; a value exactly at the limit passes.
    """
    limits = dict(limits or {})
    flags = [(c, F.length(F.col(c)) > F.lit(limits.get(c, default))) for c in cols if c not in exempt]
    return df.withColumn(out_col, _join_names(flags))


def quarantine(checked: DataFrame, rules: Mapping[str, str], row_cols: Sequence[str], unique_code: Column,
               create_date: Column, api_name: str, keep: Sequence[str] = ()) -> DataFrame:
    """One exception per row and failing rule.

    ``rules`` maps an exception type to the column holding that rule's failing
    fields (a comma list, empty when the rule passes). ``exception_data`` is the
    row as a JSON object of ``row_cols``.
    """
    kinds = F.array(*[F.struct(F.lit(t).alias("exception_type"), F.col(c).alias("exception_field"))
                      for t, c in rules.items()])
    data = F.to_json(F.struct(*[F.col(c) for c in row_cols]))
    out = checked.select(*keep, unique_code.alias("unique_code"), create_date.alias("create_date"),
                         F.lit(api_name).alias("api_name"), data.alias("exception_data"),
                         F.explode(kinds).alias("_k"))
    return out.filter(F.col("_k.exception_field") != "").select(
        *keep, F.col("_k.exception_type").alias("exception_type"), "unique_code", "create_date", "api_name",
        F.col("_k.exception_field").alias("exception_field"), "exception_data")


def check_contract(df: DataFrame, not_null: Sequence[str]) -> DataFrame:
    """Rows that would break each NOT NULL rule of a target table, in one pass."""
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in not_null]
    one = df.agg(F.count(F.lit(1)).alias("_total"), *aggs)
    stack = ", ".join(f"'{c}', `{c}`" for c in not_null)
    return one.selectExpr(f"stack({len(not_null)}, {stack}) as (column_name, violations)", "_total as total") \
        .select("column_name", F.col("violations").cast("long"), F.col("total").cast("long"))


def classify_repeats(batch: DataFrame, stored: DataFrame, keys: Sequence[str], compared: Sequence[str],
                     carry: Sequence[str] = ()) -> DataFrame:
    """For batch rows whose key is stored: 'duplicate' or 'updated' and the changed fields.

    Fields are compared null-safely. Batch rows with new keys are not output and
    nothing is dropped from the batch itself.
    """
    s = stored.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in compared])
    j = batch.join(s, list(keys), "inner")
    changed = _join_names([(c, ~F.col(c).eqNullSafe(F.col(f"_s_{c}"))) for c in compared])
    return j.select(*keys, *carry, changed.alias("changed_fields")).withColumn(
        "class", F.when(F.col("changed_fields") == "", F.lit("duplicate")).otherwise(F.lit("updated"))
    ).select(*keys, *carry, "class", "changed_fields")


def late_arrivals(df: DataFrame, event_col: str, load_col: str, id_col: str, min_days: int = 1) -> DataFrame:
    """Rows grouped by whole days of delay (truncated toward zero) where the delay exceeds ``min_days``.

    Ids are de-duplicated per delay before they are collected, so a group's
    list is bounded by the distinct ids, not by its rows.
    """
    delay = F.extract(F.lit("DAY"), F.col(load_col) - F.col(event_col)).cast("int")
    late = df.select(delay.alias("delay_days"), F.col(id_col)).filter(F.col("delay_days") > min_days)
    counts = late.groupBy("delay_days").agg(F.count(F.lit(1)).alias("rows"))
    ids = (late.filter(F.col(id_col).isNotNull()).select("delay_days", id_col).distinct()
           .groupBy("delay_days").agg(F.array_sort(F.collect_list(id_col)).alias("ids")))
    return counts.join(ids, "delay_days", "left").select(
        "delay_days", "rows",
        F.coalesce(F.col("ids"), F.array().cast("array<string>")).alias(f"{id_col}s"))


def missing_keys(a: DataFrame, b: DataFrame, key_a: Column, key_b: Column, key_name: str,
                 labels: tuple[str, str] = ("a_only", "b_only")) -> DataFrame:
    """Two-way key coverage: distinct keys of each side absent from the other (NULL keys ignored)."""
    ka = a.select(key_a.alias(key_name)).filter(F.col(key_name).isNotNull()).distinct()
    kb = b.select(key_b.alias(key_name)).filter(F.col(key_name).isNotNull()).distinct()
    left = ka.join(kb, key_name, "left_anti").select(F.lit(labels[0]).alias("side"), key_name)
    right = kb.join(ka, key_name, "left_anti").select(F.lit(labels[1]).alias("side"), key_name)
    return left.unionByName(right)


def table_diff(a: DataFrame, b: DataFrame, cols: Sequence[str], mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Rows found in one table only, after renaming ``b``'s columns by ``mapping``; NULL equals NULL."""
    if mapping:
        b = b.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])
    return outer_join_indicator(a, b, cols)


def reconcile_counts(expected: DataFrame, loaded: DataFrame, bucket: str, expected_col: str = "expected",
                     loaded_col: str = "loaded") -> DataFrame:
    """Expected against landed counts per bucket, with the difference; missing counts are 0."""
    e = expected.groupBy(bucket).agg(F.count(F.lit(1)).alias(expected_col))
    lo = loaded.groupBy(bucket).agg(F.count(F.lit(1)).alias(loaded_col))
    j = e.join(lo, bucket, "full_outer").fillna(0, subset=[expected_col, loaded_col])
    return j.withColumn("difference", F.col(expected_col) - F.col(loaded_col))


def freshness(spark: SparkSession, inputs: Mapping[str, DataFrame], as_of: dt.date) -> DataFrame:
    """Whether every input is current for ``as_of`` before a dependent rebuild.

    Each input is a one-column frame of dates; its newest date is taken. An
    input with no rows is not current. Returns one row per input and one
    ``all`` row with the overall verdict and the oldest of the newest dates.
    """
    parts = [df.agg(F.max(df.columns[0]).alias("newest_date")).select(F.lit(name).alias("input"), "newest_date")
             for name, df in inputs.items()]
    per = reduce(lambda x, y: x.unionByName(y), parts)
    current = F.coalesce(F.col("newest_date") == F.lit(as_of), F.lit(False))
    per = per.withColumn("ready", current).withColumn("oldest", F.lit(None).cast("date"))
    total = per.agg(F.lit("all").alias("input"), F.lit(None).cast("date").alias("newest_date"),
                    F.bool_and("ready").alias("ready"), F.min("newest_date").alias("oldest"))
    return per.unionByName(total)


def load_audit(pages: DataFrame, group: Sequence[Column | str], declared: Column, fetched: Column,
               refetched: Column) -> DataFrame:
    """Page, declared, fetched and refetched counts per load; ``short = declared - fetched``."""
    return pages.groupBy(*group).agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum(declared).cast("long").alias("declared"),
        F.sum(fetched).cast("long").alias("fetched"),
        F.count_if(refetched).alias("refetched_pages"),
    ).withColumn("short", F.col("declared") - F.col("fetched"))
