"""File sources and sinks: dropped files, survey CSVs, bulk exports, JSON output.

Batch times come from file names (``name_yyyyMMddHHmmss.ext``) and are parsed
from their digits into zone-less timestamps, so the session time zone never
shifts them.
"""

from __future__ import annotations

import datetime as dt
import re
import urllib.parse
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratum.functions.dates import ntz

STAMP = r"(\d{14})"


def drop_time(file_col: str | Column) -> Column:
    """The ``yyyyMMddHHmmss`` time in a file name as TIMESTAMP_NTZ; NULL when absent or invalid."""
    c = F.col(file_col) if isinstance(file_col, str) else file_col
    s = F.regexp_extract(c, STAMP, 1)

    def part(start: int, n: int) -> Column:
        return F.substring(s, start, n).cast("int")

    ts = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2),
                                  part(13, 2).cast("decimal(8,6)"))
    return F.when(s != "", ts)


def file_drop_scan(files: DataFrame, now: dt.datetime, lookback_seconds: int = 5600,
                   name_col: str = "file_name") -> DataFrame:
    """Files whose name time lies in ``(now - lookback, now]``; unparsable names are skipped."""
    t = drop_time(name_col)
    lo = ntz(now - dt.timedelta(seconds=lookback_seconds))
    hi = ntz(now)
    return files.withColumn("drop_time", t).filter((F.col("drop_time") > lo) & (F.col("drop_time") <= hi))


def list_files(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """File names and modification times below ``path`` (contents are not read)."""
    df = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    return df.select(F.col("path"), F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
                     "modificationTime", "length")


def clean_header(name: str) -> str:
    """Survey header to column name: drop byte-order-mark residue, dots and spaces to '_', lower."""
    name = name.replace("\ufeff", "").replace("\u00ef\u00bb\u00bf", "")
    name = re.sub(r"^(X\.)?U\.FEFF\.", "", name)  # the mark as spelt by tools that escape it
    name = re.sub(r"[.\s]+", "_", name.strip()).strip("_")
    return name.lower()


def csv_scan(spark: SparkSession, path: str, mapping: Mapping[str, str] | None = None,
             schema: StructType | None = None, sep: str = ",", encoding: str = "UTF-8") -> DataFrame:
    """Read header CSV files as text, normalise headers, rename by ``mapping`` and cast to ``schema``.

    Quoted values may hold separators, line breaks and doubled quotes. Each
    file's columns are matched by its own header, so their order may differ
    from file to file. Columns are read as strings (identifiers that look
    numeric stay text) and cast with ``try_cast`` so a bad value becomes NULL
    instead of failing the load. Each row keeps its source file name.
    """
    lines = spark.read.option("encoding", encoding).text(path).select("value", F.col("_metadata.file_path").alias("file"),
                                                                      F.col("_metadata.file_block_start").alias("start"))
    # one row per file: a file's first block is read by one task, in order
    heads = lines.filter("start = 0").groupBy("file").agg(F.first("value").alias("head"))
    alike = heads.groupBy("head").agg(F.collect_list("file").alias("files")).collect()
    reader = (spark.read.option("header", True).option("sep", sep).option("encoding", encoding).option("inferSchema", False)
              .option("multiLine", True).option("escape", '"').option("mode", "PERMISSIVE"))
    frames = []
    for row in alike:
        raw = reader.csv([_decoded(file) for file in row["files"]])
        frames.append(_to_table(raw.toDF(*[clean_header(c) for c in raw.columns]), mapping, schema))
    if not frames:
        raise FileNotFoundError(f"no CSV file with a header below {path}")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def _decoded(uri: str) -> str:
    """A file's path from its URI, which escapes spaces and other signs."""
    return urllib.parse.unquote(uri)


def _to_table(renamed: DataFrame, mapping: Mapping[str, str] | None, schema: StructType | None) -> DataFrame:
    if mapping:
        renamed = renamed.select(*[F.col(src).alias(dst) for src, dst in mapping.items() if src in renamed.columns])
    if schema is not None:
        renamed = renamed.select(*[
            (F.col(f.name).try_cast(f.dataType) if f.name in renamed.columns else F.lit(None).cast(f.dataType))
            .alias(f.name) for f in schema.fields])
    return renamed.withColumn("source_file", F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1))


def bulk_export_scan(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Read fully quoted delimited exports with CRLF line ends and embedded newlines.

    Multi-line records are parsed by Spark's CSV reader (``multiLine``); each
    file is one partition, so files are the unit of parallelism. A line break
    inside a quoted value is read as ``\n`` whatever its form in the file.
    """
    return (spark.read.schema(schema).option("header", True).option("sep", sep).option("quote", '"')
            .option("escape", '"').option("multiLine", True)
            .option("mode", "FAILFAST").csv(path)
            .withColumn("source_file", F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1)))


def json_sink(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write results or mismatch lists as JSON lines."""
    df.write.mode(mode).json(path)


def count_rows_per_file(df: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Data rows per source file (the header line is not a row)."""
    return df.groupBy(file_col).agg(F.count(F.lit(1)).alias("rows"))


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols)
