"""Parquet table access for the warehouse layers.

Each raw table is one Parquet data set below a data folder, named after the
table. Reads are lazy: filters and column selections applied by the jobs reach
the Parquet scan (row-group pruning, column pruning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored below ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return what ``path`` then holds, with the columns of ``df`` in their order."""
    write_table(df, path, mode, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*[F.col(f"`{c}`") for c in df.columns])


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet (the full-refresh or append sink)."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
