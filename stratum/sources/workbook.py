"""Workbook (``.xlsx``) drops read as Spark tables.

A workbook is a zip of XML parts. Files are listed with Spark's ``binaryFile``
source and decoded in ``mapInPandas``: each file becomes cell rows
``(file_name, sheet, row_num, header, cells)`` with every value kept as the text the
workbook stores (identifiers such as ``600519`` stay text, never ``600519.0``).
One task decodes one file; many workbooks decode in parallel.

The first row of each sheet is its header. The decoder turns it into column names and
gives them to each row of the sheet, so ``load_workbooks`` fills all staging tables from one
pass over the files. A sheet missing from a workbook simply adds no rows, and missing
columns come out NULL.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions import text
from stratum.sources.files import drop_time

CELL_SCHEMA = "path string, file_name string, sheet string, row_num int, header array<string>, cells array<string>"
MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
HEADER_ROW = 1
ROWS_PER_BATCH = 10_000

# Executors unpickle the decoder from its code, so they need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(text)


def _tag(name: str) -> str:
    return f"{{{MAIN_NS}}}{name}"


def column_index(ref: str) -> int:
    """0-based column of a cell reference such as ``AB12``."""
    n = 0
    for ch in re.match(r"[A-Z]+", ref).group(0):
        n = n * 26 + ord(ch) - 64
    return n - 1


def _text(node) -> str:
    """All ``<t>`` text below a shared or inline string (rich text runs are joined)."""
    return "".join(t.text or "" for t in node.iter(_tag("t")))


def sheet_parts(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.iter(f"{{{PKG_REL_NS}}}Relationship")}
    out = []
    for s in wb.iter(_tag("sheet")):
        t = target[s.get(f"{{{REL_NS}}}id")].lstrip("/")
        out.append((s.get("name"), t if t.startswith("xl/") else "xl/" + t))
    return out


def read_cells(content: bytes) -> Iterator[tuple[str, int, list[str | None]]]:
    """(sheet, 1-based row number, cell texts) for every non-empty row of a workbook."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in zf.namelist():
        shared = [_text(si) for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).iter(_tag("si"))]
    for name, part in sheet_parts(zf):
        with zf.open(part) as fh:
            for _, row in ET.iterparse(fh):
                if row.tag != _tag("row"):
                    continue
                cells: dict[int, str | None] = {}
                for pos, c in enumerate(row.iter(_tag("c"))):
                    ref = c.get("r")
                    idx = column_index(ref) if ref else pos
                    kind = c.get("t")
                    v = c.find(_tag("v"))
                    if kind == "inlineStr":
                        val = _text(c.find(_tag("is")))
                    elif v is None:
                        val = None
                    elif kind == "s":
                        val = shared[int(v.text)]
                    else:
                        val = v.text
                    cells[idx] = val
                if cells:
                    width = max(cells) + 1
                    yield name, int(row.get("r")), [cells.get(i) for i in range(width)]
                row.clear()


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["path", "file_name", "sheet", "row_num", "header", "cells"]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            file_name = path.rsplit("/", 1)[-1]
            headers: dict[str, list[str | None]] = {}
            buf = []
            for sheet, row_num, cells in read_cells(content):
                if row_num == HEADER_ROW:
                    headers[sheet] = [text.header_name(cell) if cell else None for cell in cells]
                elif sheet in headers:
                    buf.append((path, file_name, sheet, row_num, headers[sheet], cells))
                if len(buf) >= ROWS_PER_BATCH:
                    yield pd.DataFrame(buf, columns=columns)
                    buf = []
            if buf:
                yield pd.DataFrame(buf, columns=columns)


def workbook_cells(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Rows below the header of every sheet of every workbook below ``path``; the name's ``yyyyMMddHHmmss`` becomes ``drop_time``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    return files.mapInPandas(_decode, CELL_SCHEMA).withColumn("drop_time", drop_time("file_name"))


def routed_rows(cells: DataFrame, routes: Mapping[str, str], columns: Sequence[str]) -> DataFrame:
    """Rows of the routed sheets with ``columns`` as text and the ``target_table`` of their sheet.

    ``routes`` maps sheet name -> staging table name. Columns that a sheet lacks are NULL; of two
    columns with one name, the first counts. Values are not converted, so ids stay text.
    """
    target = F.coalesce(*[F.when(F.col("sheet") == sheet, F.lit(table)) for sheet, table in routes.items()])
    values = [F.get("cells", F.array_position("header", name).cast("int") - 1).alias(name) for name in columns]
    return cells.filter(F.col("sheet").isin(list(routes))).select(
        "file_name", "drop_time", "sheet", "row_num", *values, target.alias("target_table"))


def route_sheets(cells: DataFrame, routes: Mapping[str, str], columns: Sequence[str]) -> dict[str, DataFrame]:
    """One staging DataFrame per target table; a table whose sheets no workbook carries is empty."""
    rows = routed_rows(cells, routes, columns)
    return {table: rows.filter(F.col("target_table") == table).drop("target_table") for table in routes.values()}


def load_workbooks(spark: SparkSession, path: str, routes: Mapping[str, str],
                   columns: Sequence[str]) -> DataFrame:
    """All routed sheets of all workbooks below ``path`` in one table with a ``target_table`` column; each file is decoded once."""
    return routed_rows(workbook_cells(spark, path), routes, columns)
