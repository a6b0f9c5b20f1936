"""The export-line parser against a plain-Python parser built on the csv module."""

from __future__ import annotations

import csv
import datetime
import os
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loanlab.plans import ingest
from loanlab.schema import EXPORT_COLUMNS, EXPORT_HEADER
from loanlab.sources.export_csv import classify_lines, valid_records
from loanlab.streaming import jobs
from tests.conftest import data_root

INTEGER = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def parse(text, sql_type):
    """(ok, value) of one field's text under the declared type."""
    if text is None or sql_type == "string":
        return True, text
    if sql_type in ("int", "bigint"):
        if not INTEGER.fullmatch(text):
            return False, None
        v = int(text)
        limit = 2**31 if sql_type == "int" else 2**63
        return (-limit <= v < limit), v
    if sql_type == "double":
        return (True, float(text)) if DECIMAL.fullmatch(text) else (False, None)
    if not DATE.fullmatch(text):
        return False, None
    try:
        return True, datetime.date.fromisoformat(text)
    except ValueError:
        return False, None


def brute_kind(line_no, line):
    clean = line[:-1] if line.endswith("\r") else line
    if line_no == 1:
        return "header", None
    if clean == "":
        return "empty", None
    # A bare quote inside an unquoted field, or text after a closing quote, is malformed.
    if not re.fullmatch(r'(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*', clean):
        return "quarantined", None
    # The csv module would take a carriage return for the line's end.
    shown = clean.replace("\r", "\0")
    fields = [f.replace("\0", "\r") for f in next(csv.reader([shown], quotechar='"', doublequote=True, strict=True))]
    raw = re.findall(r'(?:^|,)("(?:[^"]|"")*"|[^,"]*)', clean)
    if len(fields) != len(EXPORT_COLUMNS) or len(raw) != len(EXPORT_COLUMNS):
        return "quarantined", None
    values = []
    for text, r, (_, sql_type) in zip(fields, raw, EXPORT_COLUMNS):
        ok, v = parse(None if r == "" else text, sql_type)
        if not ok:
            return "quarantined", None
        values.append(v)
    return "valid", values


# Made-up lines for the test, each bending one rule of the format.
GOOD = ("1,2,3000.5,3,11.5,100.25,A,A1,office,company,retail,3 years,0,0,1,1,0,"
        "2015-06-01,2,100,5,10.5,0,600,700,0,0,0,0,1.5,2.5,1,2001-03,5,1,1,2,3,4,5,6,0")
ODD_LINES = [
    EXPORT_HEADER,
    GOOD,
    GOOD + "\r",
    GOOD + "\r\r",
    GOOD.replace(",3000.5,3,", ",3000.5,3\r,"),
    GOOD.replace(",retail,", ',"' + 'long ""text"", ' * 8_000 + '",'),
    "",
    "\r",
    GOOD.replace(",retail,", ',"retail, banking",'),
    GOOD.replace(",retail,", ',"say ""hi""",'),
    GOOD.replace(",retail,", ', retail ,'),
    GOOD.replace(",3000.5,", ", 3000.5,"),
    GOOD.replace(",3000.5,", ",,"),
    GOOD.replace("2015-06-01", "2015-13-01"),
    GOOD.replace("2015-06-01", "2015/06/01"),
    GOOD + ",extra",
    GOOD.rsplit(",", 1)[0],
    GOOD.replace(",retail,", ',re"tail,'),
    GOOD.replace(",3000.5,", ",1e3,"),
    GOOD.replace("1,2,", "99999999999,2,", 1),
    GOOD.replace(",3,11.5,", ",99999999999,11.5,"),
]


def _compare(spark, rows):
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = {(r["file_name"], r["line_no"]): r for r in classify_lines(lines).collect()}
    names = [n for n, _ in EXPORT_COLUMNS]
    for file_name, line_no, line in rows:
        kind, values = brute_kind(line_no, line)
        row = got[(file_name, line_no)]
        assert row["kind"] == kind, (line_no, line)
        if kind == "valid":
            assert [row[n] for n in names] == values, (line_no, line)


def test_made_up_lines(spark):
    _compare(spark, [("odd.csv", i + 1, line) for i, line in enumerate(ODD_LINES)])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_table_lines(spark, folder):
    table = pq.read_table(os.path.join(data_root(), folder, "loan_csv_lines.parquet"))
    rows = [(r["file_name"], int(r["line_no"]), r["line"]) for r in table.to_pylist()]
    _compare(spark, rows)


def test_load_without_a_valid_line(spark, tmp_path):
    pq.write_table(pa.table({"file_name": ["a.csv"], "line_no": [1], "line": [EXPORT_HEADER]}), tmp_path / "loan_csv_lines.parquet")
    loaded = ingest.loan_csv_load(spark, str(tmp_path))
    assert loaded.count() == 0
    assert loaded.columns == ["file_name", "line_no", *(name for name, _ in EXPORT_COLUMNS)]


def test_summary_law_and_idempotent_load(spark):
    folder = os.path.join(data_root(), "sf0.001")
    summary = ingest.csv_load_summary(spark, folder).collect()
    for r in summary:
        assert r["lines"] == 1 + r["valid"] + r["quarantined"] + r["empty"]
    table = ingest.fresh_output(spark, "load-test")
    quarantine = ingest.fresh_output(spark, "load-test-q")
    first = ingest.loan_csv_load(spark, folder, table, quarantine).count()
    again = ingest.loan_csv_load(spark, folder, table, quarantine).count()
    assert first == again == sum(r["valid"] for r in summary)


def test_a_corrected_file_replaces_all_its_rows(spark, tmp_path):
    # Made-up deliveries of two files: first one line is malformed, then none, then no line is valid.
    table, quarantine = str(tmp_path / "table"), str(tmp_path / "quarantine")
    bad = GOOD + ",extra"
    for lines, valid, rejected in (([GOOD, bad], 1, 1), ([GOOD, GOOD], 2, 0), ([bad], 0, 1)):
        rows = [("a.csv", i + 1, line) for i, line in enumerate([EXPORT_HEADER, *lines])]
        other = [("b.csv", 1, EXPORT_HEADER), ("b.csv", 2, GOOD), ("b.csv", 3, bad)] if len(lines) == 2 and bad in lines else []
        ingest.load_lines(spark.createDataFrame(rows + other, "file_name string, line_no int, line string"), table, quarantine)
        loaded = ingest.read_by_file(spark, table, ingest.LOADED_SCHEMA)
        kept = ingest.read_by_file(spark, quarantine, ingest.QUARANTINE_SCHEMA)
        assert (loaded.where("file_name = 'a.csv'").count(), kept.where("file_name = 'a.csv'").count()) == (valid, rejected)
        assert (loaded.where("file_name = 'b.csv'").count(), kept.where("file_name = 'b.csv'").count()) == (1, 1)


def test_stream_without_a_valid_line(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(EXPORT_HEADER + "\n")
    loaded = jobs.run_csv_ingest(spark, *(str(tmp_path / name) for name in ("in", "table", "quarantine", "checkpoint")))
    assert loaded.collect() == []
    assert loaded.columns == ["file_name", "line_no", *(name for name, _ in EXPORT_COLUMNS)]


def test_accepted_lines_are_split_once(spark):
    lines = spark.createDataFrame([("a.csv", 1, "x")], "file_name string, line_no int, line string")
    plan = valid_records(classify_lines(lines))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(") == 1
