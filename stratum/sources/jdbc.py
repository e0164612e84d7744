"""JDBC reads and writes that parallelise without hand-written threads.

* ``jdbc_scan`` reads a table or a query.
* ``jdbc_range_scan`` reads an integer key in parallel slices: Spark's
  partitioned JDBC read covers every row exactly once (rows outside the bounds
  fall into the first or last slice).
* ``jdbc_paged_scan`` reads a table with no integer key through predicates
  built from key boundaries (seek paging): each slice is ``lo < key <= hi``,
  the first has no lower bound and the last no upper bound, so no row is
  skipped or read twice.
* ``jdbc_write`` appends or truncates-and-loads in batches.

A failed slice fails the Spark job; nothing is only printed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def _options(conn: Mapping[str, str]) -> dict[str, str]:
    return {k: v for k, v in conn.items() if k != "url"}


def jdbc_scan(spark: SparkSession, conn: Mapping[str, str], table_or_query: str, fetch_size: int = 10_000) -> DataFrame:
    """Read a whole table, or a query when the text starts with SELECT."""
    r = spark.read.format("jdbc").option("url", conn["url"]).options(**_options(conn)).option("fetchsize", fetch_size)
    if table_or_query.lstrip().lower().startswith("select"):
        return r.option("query", table_or_query).load()
    return r.option("dbtable", table_or_query).load()


def key_bounds(spark: SparkSession, conn: Mapping[str, str], table: str, key: str) -> tuple[int | None, int | None]:
    """Smallest and greatest key, read with one pushed-down aggregate query."""
    row = jdbc_scan(spark, conn, f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}").first()
    return row[0], row[1]


def jdbc_range_scan(spark: SparkSession, conn: Mapping[str, str], table: str, key: str,
                    step: int = 10_000, max_partitions: int = 10_000) -> DataFrame:
    """Read ``table`` in parallel slices of ``step`` keys between its min and max key."""
    lo, hi = key_bounds(spark, conn, table, key)
    if lo is None:
        return jdbc_scan(spark, conn, table)
    n = max(1, min(max_partitions, (int(hi) - int(lo)) // step + 1))
    return spark.read.jdbc(conn["url"], table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=n, properties=_options(conn))


def seek_predicates(key: str, boundaries: Sequence[str]) -> list[str]:
    """``WHERE`` clauses of the slices between sorted key boundaries (values already quoted)."""
    if not boundaries:
        return ["1=1"]
    preds = [f"{key} <= {boundaries[0]}"]
    preds += [f"{key} > {a} AND {key} <= {b}" for a, b in zip(boundaries, boundaries[1:])]
    preds.append(f"{key} > {boundaries[-1]} OR {key} IS NULL")
    return preds


def jdbc_paged_scan(spark: SparkSession, conn: Mapping[str, str], table: str, key: str,
                    boundaries: Sequence[str]) -> DataFrame:
    """Read ``table`` in one partition per slice between key boundaries (seek paging)."""
    return spark.read.jdbc(conn["url"], table, predicates=seek_predicates(key, boundaries),
                           properties=_options(conn))


def jdbc_write(df: DataFrame, conn: Mapping[str, str], table: str, mode: str = "append",
               batch_size: int = 1000, truncate: bool = True) -> None:
    """Batched insert (``append``) or full refresh (``overwrite`` with truncate keeps the table definition)."""
    (df.write.format("jdbc").option("url", conn["url"]).options(**_options(conn)).option("dbtable", table)
     .option("batchsize", batch_size).option("truncate", str(truncate).lower()).mode(mode).save())
