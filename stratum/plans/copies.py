"""Table copies and column protection.

* ``range_copy`` copies a table in slices of an integer key and proves every
  row landed exactly once by comparing per-slice counts of source and target;
  any difference fails the job. ``text_range_copy`` does the same by a text key.
* ``replicate`` copies a list of tables into a target store (a catalog
  database backed by a folder), creating missing targets; ``schema.table``
  becomes ``schema_table``.
* ``encrypt_columns`` protects columns with AES: ECB with PKCS7 padding gives
  deterministic ciphertext (equal values stay joinable), GCM a random IV.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.operators import relational
from stratum.session import work_path
from stratum.sources.tables import read_table, stored

EXAMPLE_KEY = "stratum-demo-key"  # 16-byte example key for demonstrations; real runs pass their own


class CopyMismatch(RuntimeError):
    """A slice landed with a different row count than its source."""


def slice_of(key: str, lo: int, step: int) -> Column:
    """Slice number of ``key`` for slices ``(lo - 1 + i*step, lo - 1 + (i+1)*step]``."""
    return F.floor((F.col(key) - F.lit(lo)) / F.lit(step)).cast("long")


def range_copy(df: DataFrame, key: str, target: str, step: int = 10_000) -> DataFrame:
    """Copy ``df`` to Parquet at ``target`` in key slices; verify per-slice counts; return the copy."""
    bounds = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    if bounds["lo"] is None:
        df.write.mode("overwrite").parquet(target)
        return df.sparkSession.read.parquet(target)
    lo = int(bounds["lo"])
    n_slices = (int(bounds["hi"]) - lo) // step + 1
    spark = df.sparkSession
    parts = max(1, min(n_slices, spark.sparkContext.defaultParallelism * 4))
    # range partitioning keeps each slice's keys together in a few output files
    df.repartitionByRange(parts, key).write.mode("overwrite").parquet(target)
    copied = spark.read.parquet(target)
    src = df.groupBy(slice_of(key, lo, step).alias("slice")).agg(F.count(F.lit(1)).alias("src"))
    dst = copied.groupBy(slice_of(key, lo, step).alias("slice")).agg(F.count(F.lit(1)).alias("dst"))
    bad = src.join(dst, "slice", "full_outer").filter(~F.col("src").eqNullSafe(F.col("dst"))).limit(5).collect()
    if bad:
        raise CopyMismatch(f"slices copied with wrong counts: {[tuple(r) for r in bad]}")
    return copied


def finance_range_copy(spark: SparkSession, data_dir: str, step: int = 10_000) -> DataFrame:
    """The ledger table copied in slices of ``entry_id``; every row lands exactly once."""
    entries = read_table(spark, data_dir, "finance_entries")
    copied = range_copy(entries, "entry_id", work_path(spark, "finance_range_copy") + "/finance_entries", step)
    return copied.select("entry_id", "ledger", "date_key", "job_key", "amount", "row_created")


def text_slices(df: DataFrame, key: str, rows: int = 5000) -> DataFrame:
    """Each distinct ``key`` with its ``slice``: ranges of keys in code-point order that hold about ``rows`` rows.

    A key's slice follows from the rows before it, so a slice has under twice ``rows`` rows. A key
    with more than ``rows`` rows has a slice to itself. Slices are numbered from 0 without gaps.
    """
    counts = relational.number_rows(df.groupBy(key).agg(F.count("*").alias("_n")), [F.col(key)], rows, "_row", "_block")
    blocks = counts.groupBy("_block").agg(F.sum("_n").alias("_rows"))  # a small share of the keys
    earlier = F.sum("_rows").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select("_block", F.coalesce(earlier, F.lit(0)).alias("_earlier"))
    within = F.sum("_n").over(Window.partitionBy("_block").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1))
    before = F.col("_earlier") + F.coalesce(F.col("_within"), F.lit(0))
    place = 2 * F.floor(before / rows) + (F.col("_n") > rows).cast("int")
    placed = counts.withColumn("_within", within).join(blocks, "_block").select(key, place.alias("_place"))
    numbers = relational.number_rows(placed.select("_place").distinct(), [F.col("_place")], row_col="_number")
    return placed.join(numbers, "_place").select(key, (F.col("_number") - 1).cast("int").alias("slice"))


def text_range_copy(df: DataFrame, key: str, target: str, rows: int = 5000) -> DataFrame:
    """Copy ``df`` to Parquet at ``target`` in slices of a text key; verify per-slice counts; return the copy with ``slice``."""
    slices = text_slices(df, key, rows).withColumnRenamed(key, "_key")
    sliced = df.join(slices, F.col(key).eqNullSafe(F.col("_key"))).select("slice", *df.columns)
    copied = stored(sliced.repartitionByRange("slice"), target)
    expected = df.groupBy(key).agg(F.count("*").alias("_n")).join(slices, F.col(key).eqNullSafe(F.col("_key"))).groupBy("slice").agg(F.sum("_n").alias("src"))
    bad = expected.join(copied.groupBy("slice").agg(F.count("*").alias("dst")), "slice", "full_outer").filter("not src <=> dst").limit(5).collect()
    if bad:
        raise CopyMismatch(f"slices copied with wrong counts: {[tuple(row) for row in bad]}")
    return copied


def text_key_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The role snapshots, which have no integer key, copied in slices of the role id; every row lands exactly once."""
    return text_range_copy(read_table(spark, data_dir, "role_snapshots"), "role_id", work_path(spark, "text_key_copy")).select(
        "slice", "role_id", "snapshot_date", "staff_id", "staff_name", "role_code", "office_code", "group_code", "country_code", "ou_status", "termination_date")


def target_name(source: str) -> str:
    return source.replace(".", "_")


def replicate(spark: SparkSession, sources: dict[str, DataFrame], store: str, database: str = "replica") -> DataFrame:
    """Copy each source into ``database`` (tables stored below ``store``), creating missing tables.

    Every copy replaces the target's rows with exactly the source rows and is
    checked by count; a mismatch fails the job.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    rows = []
    for name, df in sources.items():
        tgt = target_name(name)
        qualified = f"{database}.{tgt}"
        if not spark.catalog.tableExists(qualified):
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
            spark.sql(f"CREATE TABLE {qualified} ({cols}) USING parquet LOCATION '{store}/{tgt}'")
        df.write.insertInto(qualified, overwrite=True)
        src_n, dst_n = df.count(), spark.table(qualified).count()
        if src_n != dst_n:
            raise CopyMismatch(f"{name}: {src_n} source rows, {dst_n} copied")
        rows.append((tgt, src_n, dst_n))
    return spark.createDataFrame(rows, "target_table string, source_rows bigint, target_rows bigint")


def replicate_tables(spark: SparkSession, data_dir: str,
                     names: Sequence[str] = ("staff_directory", "staff_alias", "work_calendar")) -> DataFrame:
    """Replicate the listed raw tables; a qualified ``schema.table`` name reads table ``table``."""
    sources = {n: read_table(spark, data_dir, n.split(".")[-1]) for n in names}
    return replicate(spark, sources, work_path(spark, "replicate_tables"))


def _no_breaks(c: Column) -> Column:
    return F.regexp_replace(c, r"[\r\n]", "")


def encrypt_column(c: str | Column, key: str, mode: str = "ECB") -> Column:
    """Base64 (no line breaks) of AES over the UTF-8 bytes; ECB uses PKCS7 padding. NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    padding = "PKCS" if mode == "ECB" else "DEFAULT"
    return _no_breaks(F.base64(F.aes_encrypt(col, F.lit(key), F.lit(mode), F.lit(padding))))


def decrypt_column(c: str | Column, key: str, mode: str = "ECB") -> Column:
    """Inverse of ``encrypt_column``."""
    col = F.col(c) if isinstance(c, str) else c
    padding = "PKCS" if mode == "ECB" else "DEFAULT"
    return F.aes_decrypt(F.unbase64(col), F.lit(key), F.lit(mode), F.lit(padding)).cast("string")


def encrypt_columns(df: DataFrame, cols: Sequence[str], key: str, mode: str = "ECB",
                    suffix: str = "_enc") -> DataFrame:
    """Replace each column of ``cols`` by its ciphertext column ``<col><suffix>``."""
    out = df
    for c in cols:
        out = out.withColumn(f"{c}{suffix}", encrypt_column(c, key, mode)).drop(c)
    return out


def decrypt_columns(df: DataFrame, cols: Sequence[str], key: str, mode: str = "ECB",
                    suffix: str = "_enc") -> DataFrame:
    out = df
    for c in cols:
        out = out.withColumn(c, decrypt_column(f"{c}{suffix}", key, mode)).drop(f"{c}{suffix}")
    return out


def encrypt_staff_columns(spark: SparkSession, data_dir: str, key: str = EXAMPLE_KEY) -> DataFrame:
    """Staff names encrypted deterministically (AES-128 ECB, PKCS7, Base64) so they stay joinable."""
    if len(key.encode()) != 16:
        raise ValueError("AES-128 needs a 16-byte key")
    d = read_table(spark, data_dir, "staff_directory").select("staff_id", "staff_name")
    return encrypt_columns(d, ["staff_name"], key)

