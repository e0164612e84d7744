"""Bounded samples of labelled rows, for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def hashed_sample(rows: DataFrame, size: int, key: str = "doc_id", group: Column | None = None) -> DataFrame:
    """About `size` rows per value of `group` (of all rows without one), the same on every run.

    Rows are taken by the hash of `key`, at a rate that counts of the whole table give. A
    limit of twice the expected number bounds the result. Each value of `group` takes a count on the driver, so it should have few.
    """
    group = F.lit(0) if group is None else group
    place = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(_STEPS))
    counts = rows.groupBy(group.alias("g")).count().collect()
    if not counts:
        return rows.limit(0)
    rates = F.create_map(*(F.lit(x) for row in counts if row["g"] is not None for x in (row["g"], min(_STEPS, _STEPS * size // row["count"] + 1))))
    return rows.where(place < rates[group]).limit(2 * size * len(counts))
