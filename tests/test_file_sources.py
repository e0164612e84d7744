"""Workbook, survey CSV and bulk-export readers, on small files the tests write.

Every value in these files is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

from pyspark.sql import functions as F

from stratum.sources import files, workbook

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def tiny_workbook(sheets: dict[str, str], shared: list[str]) -> bytes:
    """A workbook from raw ``<sheetData>`` bodies and a shared-string list."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        names = list(sheets)
        zf.writestr("xl/workbook.xml", f'<workbook {MAIN} {REL}><sheets>' + "".join(
            f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(names))
            + "</sheets></workbook>")
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(
                        f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml"/>'
                        for i in range(len(names))) + "</Relationships>")
        zf.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>" + "".join(
            f"<si><t>{s}</t></si>" for s in shared[:-1]) +
            f"<si><r><t>{shared[-1][:2]}</t></r><r><t>{shared[-1][2:]}</t></r></si></sst>")
        for i, n in enumerate(names):
            zf.writestr(f"xl/worksheets/sheet{i + 1}.xml", f"<worksheet {MAIN}><sheetData>{sheets[n]}</sheetData></worksheet>")
    return buf.getvalue()


def test_workbook_sheets_route_to_tables_with_ids_as_text(spark, tmp_path):
    shared = ["Ticker Symbol", "Security ID", "Name", "Stock A", "Fund B"]
    stock = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
             '<row r="2"><c r="A2" t="inlineStr"><is><t>600519</t></is></c><c r="B2"><v>100234</v></c>'
             '<c r="C2" t="s"><v>3</v></c></row>'
             '<row r="4"><c r="A4" t="inlineStr"><is><t>000001</t></is></c><c r="C4" t="s"><v>3</v></c></row>')
    fund = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>2</v></c></row>'
            '<row r="2"><c r="A2" t="inlineStr"><is><t>F1</t></is></c><c r="C2" t="s"><v>4</v></c></row>')
    (tmp_path / "securities_20240105093000.xlsx").write_bytes(tiny_workbook({"Stock": stock, "Fund": fund}, shared))
    (tmp_path / "securities_20240106093000.xlsx").write_bytes(tiny_workbook({"Stock": stock}, shared))
    tables = workbook.route_sheets(workbook.workbook_cells(spark, str(tmp_path)),
                                   {"Stock": "listed", "Fund": "fund", "Bond": "bond"},
                                   ["ticker_symbol", "security_id", "name", "party_id"])
    listed = sorted(tuple(r) for r in tables["listed"].select("file_name", "row_num", "ticker_symbol", "security_id",
                                                              "name", "party_id").collect())
    assert listed == [
        ("securities_20240105093000.xlsx", 2, "600519", "100234", "Stock A", None),
        ("securities_20240105093000.xlsx", 4, "000001", None, "Stock A", None),
        ("securities_20240106093000.xlsx", 2, "600519", "100234", "Stock A", None),
        ("securities_20240106093000.xlsx", 4, "000001", None, "Stock A", None)]
    fund_rows = tables["fund"].select("ticker_symbol", "security_id", "name", "drop_time").collect()
    assert [tuple(r) for r in fund_rows] == [("F1", None, "Fund B", dt.datetime(2024, 1, 5, 9, 30))]
    assert tables["bond"].count() == 0


def test_workbooks_are_decoded_once_and_headers_become_column_names(spark, tmp_path):
    headers = ["Hours (Planned)", "Cost/Fee", "Start - End", "E-Mail  Addr.", "Cost/Fee", "x"]
    cells = "".join(f'<c r="{column}1" t="s"><v>{i}</v></c>' for i, column in enumerate("ABCDE"))
    values = "".join(f'<c r="{column}2"><v>{i}</v></c>' for i, column in enumerate("ABCDE"))
    sheet = f'<row r="1">{cells}</row><row r="2">{values}</row>'
    (tmp_path / "plan_20240105093000.xlsx").write_bytes(tiny_workbook({"One": sheet, "Two": sheet, "Other": sheet}, headers))
    columns = ["hours_planned", "cost_or_fee", "start_end", "e_mail_addr"]
    loaded = workbook.load_workbooks(spark, str(tmp_path), {"One": "first", "Two": "second", "None": "third"}, columns)
    assert sorted(tuple(r) for r in loaded.select("target_table", *columns).collect()) == [
        ("first", "0", "1", "2", "3"), ("second", "0", "1", "2", "3")]
    assert loaded._jdf.queryExecution().executedPlan().toString().count("MapInPandas") == 1


def test_column_index_and_header_cleaning():
    assert [workbook.column_index(r) for r in ("A1", "Z9", "AA10", "AB3")] == [0, 25, 26, 27]
    assert files.clean_header("﻿X.U.FEFF.Year") == "year"
    assert files.clean_header("X.U.FEFF.Pulse.Survey.Code") == "pulse_survey_code"
    assert files.clean_header("Comments.Category") == "comments_category"
    assert files.clean_header("Sub.category") == "sub_category"


def test_survey_csv_keeps_quoted_records_whole_and_matches_columns_by_name(spark, tmp_path):
    from pyspark.sql import types as T

    (tmp_path / "a 1.csv").write_text('year,comment\n2023,"line one\nline two"\n2023,"said ""no, never"" twice"\n', encoding="utf-8")
    (tmp_path / "b.csv").write_text("comment,year\nswapped,2024\n", encoding="utf-8")
    schema = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("comment", T.StringType())])
    got = sorted(tuple(r) for r in files.csv_scan(spark, str(tmp_path), schema=schema).select("year", "comment").collect())
    assert got == [(2023, "line one\nline two"), (2023, 'said "no, never" twice'), (2024, "swapped")]


def test_survey_csv_headers_map_to_the_fixed_table(spark, tmp_path):
    (tmp_path / "survey_2023.csv").write_text(
        "﻿X.U.FEFF.Year,Pulse.Survey.Code,Answer,Extra\n2023,P1,\"yes, mostly\",z\n2023,P2,,z\n", encoding="utf-8")
    (tmp_path / "survey_2024.csv").write_text("X.U.FEFF.Year,Pulse.Survey.Code,Answer\n2024,P3,no\n", encoding="utf-8")
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("survey_year", T.IntegerType()), T.StructField("code", T.StringType()),
                           T.StructField("answer", T.StringType()), T.StructField("question", T.StringType())])
    df = files.csv_scan(spark, str(tmp_path), mapping={"year": "survey_year", "pulse_survey_code": "code",
                                                       "answer": "answer"}, schema=schema)
    got = sorted(tuple(r) for r in df.select("survey_year", "code", "answer", "question", "source_file").collect())
    assert got == [(2023, "P1", "yes, mostly", None, "survey_2023.csv"), (2023, "P2", None, None, "survey_2023.csv"),
                   (2024, "P3", "no", None, "survey_2024.csv")]


def test_bulk_export_keeps_embedded_newlines_and_quotes(spark, tmp_path):
    text = ('"Id"|"IsDeleted"|"Name"|"CreatedDate"\r\n'
            '"a1"|"false"|"line one\r\nline two"|"2024-01-02T03:04:05.000000"\r\n'
            '"a2"|"true"|"say ""hi"" | bye"|"2024-01-03T00:00:00.000000"\r\n')
    (tmp_path / "export_1.csv").write_bytes(text.encode("utf-8"))
    df = files.bulk_export_scan(spark, str(tmp_path), "id string, is_deleted string, name string, created_date timestamp_ntz",
                                sep="|")
    got = sorted(tuple(r) for r in df.select("id", "is_deleted", "name", "created_date").collect())
    # a line break inside a quoted value is read as "\n", whatever its form in the file
    assert got == [("a1", "false", "line one\nline two", dt.datetime(2024, 1, 2, 3, 4, 5)),
                   ("a2", "true", 'say "hi" | bye', dt.datetime(2024, 1, 3))]
    counts = files.count_rows_per_file(df).collect()
    assert [tuple(r) for r in counts] == [("export_1.csv", 2)]


def test_file_drop_scan_keeps_names_inside_the_look_back(spark):
    names = spark.createDataFrame([("securities_20240105093000.xlsx",), ("securities_20240105080000.xlsx",),
                                   ("securities_2024010509300.xlsx",), ("notes.txt",)], "file_name string")
    kept = files.file_drop_scan(names, dt.datetime(2024, 1, 5, 10, 0, 0), lookback_seconds=5600)
    assert [r[0] for r in kept.select("file_name").collect()] == ["securities_20240105093000.xlsx"]
