"""Publishing rows by key into a serving database, page by page.

The database is reached through Python's database interface (DB-API), so any driver that the
executors have installed can stand in for the built-in SQLite files. Rows are dealt into shards
by key. One task writes a shard, in pages of a fixed size. A page is one transaction: its rows
replace those of equal keys or delete them, and a ledger table notes the page. A task that runs
again finds its pages in the ledger and skips them, so each page takes effect once.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import sqlite3
import sys
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, DataSourceWriter, InputPartition, WriterCommitMessage
from pyspark.sql.pandas.types import to_arrow_schema

# Executors unpickle the source from its code, so they need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORMAT = "keyed_table"
SHARD, REMOVED = "_shard", "removed"
LEDGER = "create table if not exists published_pages (target text, publish text, page integer, row_count integer, primary key (target, publish, page))"


def local_path(folder: str) -> str:
    """The path of a folder on a file system that the driver and all executors mount."""
    path = folder.removeprefix("file:") if folder.startswith("file:") else folder
    if "://" in path and not path.startswith("//"):
        raise ValueError(f"SQLite files need a mounted folder, not {folder}")
    return "/" + path.lstrip("/")


def connect(folder: str, shard: int) -> sqlite3.Connection:
    """The database of one shard."""
    return sqlite3.connect(f"{folder}/shard-{shard:05d}.db", timeout=60, isolation_level=None)


def _quoted(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _plain(column: pa.Array) -> list:
    """The values of a column as the database stores them."""
    kind = column.type
    if pa.types.is_date(kind):
        return column.cast(pa.string()).to_pylist()
    values = column.to_pylist()
    if pa.types.is_timestamp(kind):  # local time without a zone
        return [value and (value.astimezone().replace(tzinfo=None) if value.tzinfo else value).isoformat() for value in values]
    return [None if value is None else str(value) for value in values] if pa.types.is_decimal(kind) else values


def _typed(values: Sequence, kind: pa.DataType) -> pa.Array:
    """Stored values of a column as Spark expects them."""
    if pa.types.is_date(kind):
        return pa.array(values, pa.string()).cast(kind)
    if pa.types.is_timestamp(kind):
        times = [value and dt.datetime.fromisoformat(value) for value in values]
        return pa.array([time and time.astimezone() for time in times] if kind.tz else times, kind)
    if pa.types.is_decimal(kind):
        values = [None if value is None else decimal.Decimal(value) for value in values]
    elif pa.types.is_boolean(kind):
        values = [None if value is None else bool(value) for value in values]
    return pa.array(values, kind)


@dataclass
class Written(WriterCommitMessage):
    pages: int
    rows: int


class KeyedWriter(DataSourceArrowWriter):
    """Writes rows that come sorted by shard and key."""

    def __init__(self, options: dict, schema: T.StructType):
        self.folder, self.table, self.publish = options["path"], options["table"], options["publish"]
        self.keys = json.loads(options["keys"])
        self.page_size = int(options["page_size"])
        self.columns = [name for name in schema.names if name not in (SHARD, REMOVED)]

    def statements(self) -> tuple[str, str, str]:
        """How to create the table, to insert or replace a row, and to delete one by key."""
        keys, columns = ([_quoted(name) for name in names] for names in (self.keys, self.columns))
        table = _quoted(self.table)
        changes = [f"{name} = excluded.{name}" for name in columns if name not in keys]
        action = f"do update set {', '.join(changes)}" if changes else "do nothing"
        return (
            f"create table if not exists {table} ({', '.join(columns)}, primary key ({', '.join(keys)}))",
            f"insert into {table} ({', '.join(columns)}) values ({', '.join('?' * len(columns))}) on conflict ({', '.join(keys)}) {action}",
            f"delete from {table} where " + " and ".join(f"{name} = ?" for name in keys),
        )

    def rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Each row as its shard, whether it is removed, its key and all its values."""
        for batch in batches:
            values = {name: _plain(batch.column(name)) for name in self.columns}
            keys, whole = (zip(*(values[name] for name in names)) for names in (self.keys, self.columns))
            yield from zip(batch.column(SHARD).to_pylist(), batch.column(REMOVED).to_pylist(), keys, whole)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        create, upsert, delete = self.statements()
        pages = total = 0
        for shard, rows in groupby(self.rows(iterator), key=itemgetter(0)):
            with closing(connect(self.folder, shard)) as database:
                database.execute(LEDGER)
                database.execute(create)
                page = 0
                while some := list(islice(rows, self.page_size)):
                    database.execute("begin immediate")
                    place = self.table, self.publish, page, len(some)
                    if database.execute("insert into published_pages values (?, ?, ?, ?) on conflict do nothing", place).rowcount:
                        database.executemany(delete, [key for _, removed, key, _ in some if removed])
                        database.executemany(upsert, [row for _, removed, _, row in some if not removed])
                    database.execute("commit")
                    page, total = page + 1, total + len(some)
                pages += page
        return Written(pages, total)


class Shard(InputPartition):
    pass


class KeyedReader(DataSourceReader):
    """Reads a table, one task per shard."""

    def __init__(self, options: dict, schema: T.StructType):
        self.folder, self.table, self.shards, self.schema = options["path"], options["table"], int(options["shards"]), to_arrow_schema(schema)

    def partitions(self) -> Sequence[InputPartition]:
        return [Shard(number) for number in range(self.shards)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        with closing(connect(self.folder, partition.value)) as database:
            if database.execute("select 1 from sqlite_master where name = ?", [self.table]).fetchone():
                found = database.execute(f"select {', '.join(map(_quoted, self.schema.names))} from {_quoted(self.table)}")
                while some := found.fetchmany(10_000):
                    yield pa.RecordBatch.from_arrays([_typed(values, field.type) for values, field in zip(zip(*some), self.schema)], schema=self.schema)


class KeyedTable(DataSource):
    """``format("keyed_table")``: a sharded table with a primary key."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema: T.StructType, overwrite: bool) -> DataSourceWriter:
        return KeyedWriter(dict(self.options), schema)

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return KeyedReader(dict(self.options), schema)


def publish_rows(rows: DataFrame, folder: str, table: str, keys: Sequence[str], publish: str, page_size: int = 3000, shards: int = 16) -> None:
    """Insert or replace ``rows`` by ``keys`` in ``table``; rows with a true column ``removed`` are deleted instead.

    ``keys`` have no NULLs and no repeated values in ``rows``. ``publish`` names this publish:
    the same rows sent again under the same name change nothing, also after a run that stopped
    half-way. The number of shards stays the same for the life of a table.
    """
    import os

    spark = rows.sparkSession
    spark.dataSource.register(KeyedTable)
    os.makedirs(local_path(folder), exist_ok=True)
    rows = rows if REMOVED in rows.columns else rows.withColumn(REMOVED, F.lit(False))
    dealt = rows.withColumn(SHARD, F.pmod(F.xxhash64(keys[0]), F.lit(shards)).cast("int"))
    dealt = dealt.repartition(shards, SHARD).sortWithinPartitions(SHARD, *keys)
    options = {"path": local_path(folder), "table": table, "keys": json.dumps(list(keys)), "publish": publish, "page_size": str(page_size)}
    dealt.write.format(FORMAT).mode("append").options(**options).save()


def published_rows(spark: SparkSession, folder: str, table: str, schema: T.StructType, shards: int = 16) -> DataFrame:
    """The rows that ``table`` holds now."""
    spark.dataSource.register(KeyedTable)
    return spark.read.format(FORMAT).schema(schema).options(path=local_path(folder), table=table, shards=str(shards)).load()
