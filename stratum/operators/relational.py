"""Relational building blocks: keyed upserts, deletes, joins, set operations, numbering.

All operators take and return DataFrames and add no actions of their own,
except where a scalar or a small boundary list must reach the driver
(``number_rows`` partition offsets, ``bounded_broadcast`` size checks).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.session import ensure_checkpoint_dir


def _cols(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def null_safe_equal(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    """Join condition that treats NULL as equal to NULL on every column."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def rows_differ(a_prefix: str, b_prefix: str, cols: Sequence[str]) -> Column:
    """True when any of ``cols`` differs null-safely between two prefixed column sets."""
    return reduce(lambda x, y: x | y, [~F.col(f"{a_prefix}{c}").eqNullSafe(F.col(f"{b_prefix}{c}")) for c in cols])


def bounded_broadcast(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame is
    returned unhinted and the planner (with adaptive skew handling) chooses a
    shuffle join instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def latest_per_key(df: DataFrame, keys: str | Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` values, NULLs lowest.

    Remaining columns break any further tie, so the choice is deterministic and
    exact repeats collapse. Planned as ``row_number() = 1`` over a window per
    key: Spark turns that filter into a group limit applied on each map
    partition before the shuffle as well as after it, so re-delivered rows of a
    key cost at most one row per map task, and the sort stays in generated
    code (a ``max`` over a struct falls back to a slower sort aggregate).
    """
    keys = _cols(keys)
    order_by = list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order_by + rest])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_with_ties(df: DataFrame, keys: str | Sequence[str], order_col: str) -> DataFrame:
    """All rows whose ``order_col`` equals the key's maximum (the self-join-on-MAX form)."""
    keys = _cols(keys)
    w = Window.partitionBy(*keys)
    return df.withColumn("_max", F.max(order_col).over(w)).filter(F.col(order_col) == F.col("_max")).drop("_max")


def upsert(target: DataFrame, updates: DataFrame, keys: str | Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Insert new keys and replace existing ones; the greatest ``order_by`` wins.

    Requiring an ordering (with tie-breakers) makes the winner independent of
    arrival order, so replaying the same updates changes nothing.
    """
    merged = target.unionByName(updates.select(*target.columns))
    return latest_per_key(merged, keys, order_by)


def delete_by_keys(target: DataFrame, keys_df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Remove every target row whose key appears in ``keys_df``."""
    keys = _cols(keys)
    return target.join(keys_df.select(*keys).distinct(), on=keys, how="left_anti")


def replace_children(target: DataFrame, rows: DataFrame, parent_key: str | Sequence[str]) -> DataFrame:
    """Drop all children of the parents present in ``rows`` and add ``rows`` instead."""
    parent_key = _cols(parent_key)
    kept = target.join(rows.select(*parent_key).distinct(), on=parent_key, how="left_anti")
    return kept.unionByName(rows.select(*target.columns))


def anti_join(a: DataFrame, b: DataFrame, keys: str | Sequence[str], null_aware: bool = False) -> DataFrame:
    """Rows of ``a`` with no match in ``b``.

    ``null_aware=False`` is ``NOT EXISTS`` (NULL keys of ``a`` survive).
    ``null_aware=True`` is SQL ``NOT IN`` on one column: a NULL in ``b`` yields
    no rows at all and NULL keys of ``a`` never survive.
    """
    keys = _cols(keys)
    if not null_aware:
        return a.join(b.select(*keys).distinct(), on=keys, how="left_anti")
    if len(keys) != 1:
        raise ValueError("null-aware anti join takes one key column")
    k = keys[0]
    spark = a.sparkSession
    return spark.sql(
        f"SELECT * FROM {{a}} WHERE `{k}` NOT IN (SELECT `{k}` FROM {{b}})", a=a, b=b.select(k)
    )


def semi_join(a: DataFrame, b: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Rows of ``a`` whose key appears in ``b`` (``IN`` subquery); never multiplies rows."""
    keys = _cols(keys)
    return a.join(b.select(*keys), on=keys, how="left_semi")


def outer_join_indicator(a: DataFrame, b: DataFrame, cols: Sequence[str],
                         left_label: str = "left_only", right_label: str = "right_only") -> DataFrame:
    """Distinct rows of ``a`` and ``b`` over ``cols`` with a ``side`` column; NULL matches NULL.

    Returns only the rows found on one side. Both inputs are de-duplicated first,
    so how often a row repeats is not compared.
    """
    la = a.select(*cols).distinct().withColumn("_l", F.lit(True))
    rb = b.select(*cols).distinct().withColumn("_r", F.lit(True))
    joined = la.alias("l").join(rb.alias("r"), null_safe_equal(la.alias("l"), rb.alias("r"), cols), "full_outer")
    side = F.when(F.col("_r").isNull(), F.lit(left_label)).when(F.col("_l").isNull(), F.lit(right_label))
    out = joined.select(side.alias("side"),
                        *[F.coalesce(F.col(f"l.{c}"), F.col(f"r.{c}")).alias(c) for c in cols])
    return out.filter(F.col("side").isNotNull())


def union_tagged(frames: Mapping[str, DataFrame], key: str, tagged_key: str, tag_col: str | None = None) -> DataFrame:
    """``UNION ALL`` of regional frames, prefixing ``key`` with each frame's tag."""
    parts = []
    for tag, df in frames.items():
        part = df.withColumn(tagged_key, F.concat(F.lit(tag), F.col(key).cast("string")))
        if tag_col and tag_col not in df.columns:
            part = part.withColumn(tag_col, F.lit(tag))
        parts.append(part)
    return reduce(lambda x, y: x.unionByName(y), parts)


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """SQL ``UNION``: NULL for a column one side lacks, duplicates removed."""
    return a.unionByName(b, allowMissingColumns=True).distinct()


def changed_rows(new: DataFrame, old: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``EXCEPT`` over ``cols``: distinct rows of ``new`` absent from ``old``; NULL equals NULL."""
    return new.select(*cols).subtract(old.select(*cols))


def drop_zero_groups(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Keep a group only when some measure is known and non-zero.

    The test ``m1 <> 0 OR m2 <> 0 ...`` is three-valued: an unknown result
    (a NULL sum with the others zero) drops the group, as SQL ``HAVING`` does.
    """
    test = reduce(lambda x, y: x | y, [F.col(m) != 0 for m in measures])
    return df.filter(test)


def table_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Global row count plus min and max of each column."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.agg(*aggs)


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """``ORDER BY ... LIMIT k``; Spark plans it as a per-partition top-k then a merge."""
    return df.orderBy(*order_by).limit(k)


def page(df: DataFrame, order_by: Sequence[Column], offset: int, n: int) -> DataFrame:
    """Rows ``offset+1 .. offset+n`` of a multi-column sort."""
    return df.orderBy(*order_by).offset(offset).limit(n)


def number_rows(df: DataFrame, order_by: Sequence[Column], page_size: int | None = None,
                row_col: str = "row_number", page_col: str = "page") -> DataFrame:
    """Global ``ROW_NUMBER() OVER (ORDER BY ...)`` without a single-task window.

    The frame is range-partitioned and sorted by Spark; each row takes its
    position inside its partition, the sorted result is checkpointed (so the
    partitioning cannot change between the count and the numbering), and a
    per-partition offset (one small row per partition) is added. Every row gets
    exactly one number in 1..N.
    """
    ensure_checkpoint_dir(df.sparkSession)
    low_bits = (1 << 33) - 1
    ordered = (df.orderBy(*order_by)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(low_bits))))
    ordered = ordered.checkpoint(eager=True)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    numbered = ordered.join(F.broadcast(offsets), "_pid").withColumn(
        row_col, (F.col("_off") + F.col("_pos") + 1).cast("long"))
    if page_size:
        numbered = numbered.withColumn(page_col, F.floor((F.col(row_col) - 1) / F.lit(page_size)).cast("long"))
    return numbered.drop("_pid", "_pos", "_off")


def range_slices(spark: SparkSession, lo: int, hi: int, step: int) -> DataFrame:
    """Half-open integer key slices ``(lo + i*step, lo + (i+1)*step]`` covering ``(lo - 1, hi]``.

    The first slice starts one below ``lo`` so the smallest key falls inside it.
    """
    n = max(1, -(-(hi - lo + 1) // step))
    return spark.range(n).select(
        F.col("id").alias("slice"),
        (F.lit(lo - 1) + F.col("id") * step).alias("lo"),
        F.least(F.lit(lo - 1) + (F.col("id") + 1) * step, F.lit(hi)).alias("hi"),
    )


def _position(c: Column, dtype) -> Column:
    """A numeric position for binning: days for dates and timestamps, the value for numbers."""
    if isinstance(dtype, T.DateType):
        return F.datediff(c, F.lit("1970-01-01").cast("date")).cast("long")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.floor(F.unix_micros(c.cast("timestamp")) / F.lit(86_400_000_000))
    return c.cast("long")


def interval_join(points: DataFrame, ranges: DataFrame, keys: str | Sequence[str], point_col: str,
                  start_col: str, end_col: str, bin_width: int | None = 30, max_bins: int = 64,
                  point_key: Sequence[str] | None = None) -> DataFrame:
    """Left join of points to the ranges of equal keys that contain them (``start <= point <= end``).

    Both ends are inclusive. A point inside several ranges of its key appears
    once per range; a point inside none keeps one row with NULL range columns.
    Range columns other than the keys keep their names; rename clashes
    beforehand.

    With ``bin_width`` (days for date and timestamp points, units otherwise)
    the position axis is cut into bins: a point falls in one bin, a range is
    listed once per bin it touches, and the join matches on keys plus bin. A
    key with many points and ranges then compares only the pairs that share a
    bin instead of all its pairs. Ranges touching more than ``max_bins`` bins
    are not cut or dropped: they sit in one shared slot per key that every
    point also probes. The points are read once; a window over ``point_key``
    (columns that tell points apart, default all point columns) keeps either a
    point's matches or its one unmatched row. Each window group is one point's
    matches, so it stays small.
    """
    keys = _cols(keys)
    r = ranges.select(*[F.col(k).alias(f"_rk_{k}") for k in keys],
                      *[F.col(c) for c in ranges.columns if c not in keys])
    r = r.filter(F.col(start_col).isNotNull() & F.col(end_col).isNotNull() & (F.col(start_col) <= F.col(end_col)))
    range_cols = list(r.columns)
    pc, sc, ec = F.col(f"_p.{point_col}"), F.col(f"_r.{start_col}"), F.col(f"_r.{end_col}")
    same = [F.col(f"_p.{k}") == F.col(f"_r._rk_{k}") for k in keys]
    inside = (pc >= sc) & (pc <= ec)
    if not bin_width:
        joined = points.alias("_p").join(r.alias("_r"), reduce(lambda a, b: a & b, same + [inside]), "left")
        return joined.select("_p.*", *[F.col(f"_r.`{c}`") for c in range_cols]).drop(*[f"_rk_{k}" for k in keys])

    w = F.lit(bin_width)
    lo = F.floor(_position(F.col(start_col), r.schema[start_col].dataType) / w)
    hi = F.floor(_position(F.col(end_col), r.schema[end_col].dataType) / w)
    spread = hi - lo
    slots = (F.when(spread < max_bins, F.transform(F.sequence(lo, hi), lambda b: F.struct(F.lit(0).alias("l"),
                                                                                       b.alias("b"))))
             .otherwise(F.array(F.struct(F.lit(1).alias("l"), F.lit(0).cast("long").alias("b")))))
    rr = r.select("*", F.inline(slots).alias("_lvl", "_bin"), F.lit(True).alias("_hit"))
    pbin = F.floor(_position(F.col(point_col), points.schema[point_col].dataType) / w)
    probes = F.array(F.struct(F.lit(0).alias("l"), pbin.alias("b")),
                     F.struct(F.lit(1).alias("l"), F.lit(0).cast("long").alias("b")))
    pp = points.select("*", F.inline(probes).alias("_plvl", "_pbin"))
    on = same + [F.col("_p._plvl") == F.col("_r._lvl"), F.col("_p._pbin") == F.col("_r._bin"), inside]
    joined = pp.alias("_p").join(rr.alias("_r"), reduce(lambda a, b: a & b, on), "left") \
        .select("_p.*", *[F.col(f"_r.`{c}`") for c in range_cols], F.col("_r._hit"))
    ident = list(point_key) if point_key else list(points.columns)
    hits = F.count("_hit").over(Window.partitionBy(*[F.col(f"`{c}`") for c in ident]))
    kept = joined.withColumn("_hits", hits) \
        .filter(F.col("_hit").isNotNull() | ((F.col("_hits") == 0) & (F.col("_plvl") == 0)))
    return kept.drop("_plvl", "_pbin", "_hit", "_hits", *[f"_rk_{k}" for k in keys])


def backfill_columns(df: DataFrame, lookup: DataFrame, keys: str | Sequence[str], cols: Sequence[str],
                     lookup_keys: Sequence[Column] | None = None) -> DataFrame:
    """Fill ``cols`` of ``df`` from a lookup on its distinct keys.

    The lookup is reduced to one row per key first (the greatest values win)
    and joined to the distinct keys of ``df``, so a key that many rows share
    is looked up once and the rows never multiply. Columns missing from
    ``df`` are added; present ones keep their own non-NULL values.
    ``lookup_keys`` gives the lookup's key expressions when they are computed
    (a trimmed or prefixed code); by default the lookup's columns named
    ``keys``.
    """
    keys = _cols(keys)
    lk = list(lookup_keys) if lookup_keys is not None else [F.col(k) for k in keys]
    lu = lookup.select(*[e.alias(k) for e, k in zip(lk, keys)], *[F.col(c).alias(f"_new_{c}") for c in cols])
    best = lu.groupBy(*keys).agg(F.max(F.struct(*[f"_new_{c}" for c in cols])).alias("_b"))
    found = df.select(*keys).distinct().join(best, keys, "inner") \
        .select(*keys, *[F.col(f"_b._new_{c}").alias(f"_new_{c}") for c in cols])
    out = df.join(found, keys, "left")
    fills = {c: (F.coalesce(F.col(c), F.col(f"_new_{c}")) if c in df.columns else F.col(f"_new_{c}"))
             for c in cols}
    return out.withColumns(fills).drop(*[f"_new_{c}" for c in cols])


def ordered_concat(df: DataFrame, key: str | Sequence[str], order_by: Sequence[Column], cols: Sequence[str],
                   sep: str = ",", empty: str = "") -> DataFrame:
    """One row per key; each of ``cols`` joined with ``sep`` in one shared order.

    Every column lists its values in the same entry order (``order_by``, then
    the values themselves to break ties), so the n-th item of each column
    belongs to the same entry. A NULL keeps its slot as ``empty``. The entries
    of one key are gathered in one task, so keys must be small groups (one
    person's records), not a hot key of a fact table.
    """
    key = _cols(key)
    order = [c.alias(f"_k{i}") for i, c in enumerate(order_by)]
    entry = F.struct(*order, *[F.col(c).alias(f"_t_{c}") for c in cols], F.struct(*cols).alias("_v"))
    g = df.groupBy(*key).agg(F.array_sort(F.collect_list(entry)).alias("_l"))

    def field(c: str):
        return lambda s: F.coalesce(s["_v"][c].cast("string"), F.lit(empty))

    return g.select(*key, *[F.array_join(F.transform("_l", field(c)), sep).alias(c) for c in cols])
