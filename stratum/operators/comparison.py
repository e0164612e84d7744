"""Comparison of two large tables that are mostly alike, by checksums of row ranges.

Each row has a 64-bit hash, and the first bits of the hash name the row's range. Both tables
are summed up per range; where the sums agree, the range holds the same rows on both sides and is
left out. Only rows of the other ranges are shuffled and compared. Ranges follow the hash of the
whole row, not a key, so a key that holds a large part of a table is spread over all of them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.operators.relational import outer_join_indicator
from stratum.session import ensure_checkpoint_dir

#: Bits that name a range, from coarse to fine. The finest level has 2**20 ranges, so their numbers take 8 MB at most.
RANGE_BITS = (10, 20)


def _range(bits: int) -> Column:
    return F.shiftrightunsigned("_hash", 64 - bits)


def _both_sides(a: DataFrame, b: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows of both tables with ``_sign`` (1 or -1) and ``_hash``; types that differ are widened to a common one."""
    rows = a.select(*cols, F.lit(1).cast("long").alias("_sign")).unionAll(b.select(*cols, F.lit(-1).cast("long").alias("_sign")))
    missing = [F.col(c).isNull() for c in cols]  # the hash skips NULLs, so their places are hashed too
    return rows.withColumn("_hash", F.xxhash64(*cols, *missing))


def differing_ranges(rows: DataFrame, bits: int) -> DataFrame:
    """Ranges (``_range``) that do not hold the same rows on both sides, with their number of ``rows``."""
    halves = {"_low": F.col("_hash").bitwiseAND(F.lit(0xFFFFFFFF)), "_high": F.shiftright("_hash", 32)}  # whole hashes would overflow a sum
    sums = rows.groupBy(_range(bits).alias("_range")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("_sign").alias("_more"),
        *[F.sum(F.col("_sign") * half).alias(name) for name, half in halves.items()])
    return sums.filter("_more != 0 or _low != 0 or _high != 0").select("_range", "rows")


def rows_in_differing_ranges(a: DataFrame, b: DataFrame, cols: Sequence[str], few_rows: int = 1_000_000) -> DataFrame:
    """Rows of both tables from ranges that differ, with ``_sign`` 1 for ``a`` and -1 for ``b``.

    Ranges are split further while they hold more than ``few_rows`` rows in all.
    """
    ensure_checkpoint_dir(a.sparkSession)
    rows = kept = _both_sides(a, b, cols)
    for bits in RANGE_BITS:
        differing = differing_ranges(kept, bits).checkpoint()
        kept = rows.withColumn("_range", _range(bits)).join(F.broadcast(differing.select("_range")), "_range", "left_semi").drop("_range")
        if (differing.agg(F.sum("rows")).first()[0] or 0) <= few_rows:
            break
    return kept


def large_table_diff(a: DataFrame, b: DataFrame, cols: Sequence[str], mapping: Mapping[str, str] | None = None,
                     few_rows: int = 1_000_000) -> DataFrame:
    """Distinct rows found in one table only, after renaming ``b``'s columns by ``mapping``; NULL equals NULL.

    Gives the rows of ``quality.table_diff`` for tables too large to shuffle whole.
    """
    if mapping:
        b = b.select(*[F.col(source).alias(name) for source, name in mapping.items()])
    rows = rows_in_differing_ranges(a, b, cols, few_rows)
    return outer_join_indicator(rows.filter("_sign = 1"), rows.filter("_sign = -1"), cols)
