"""Parsing the raw lines of the loan CSV export files with the declared schema.

Each export file starts with a header line, then one loan per line. Fields are comma
separated; a field holding a comma or a double quote is wrapped in double quotes with inner
quotes doubled; an empty field is null. A line is valid when it has exactly as many fields as
the header and every non-empty field parses as its column's type. Everything runs as built-in
column expressions, so the parser stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlab.schema import EXPORT_COLUMNS, EXPORT_HEADER

# One CSV field: a quoted run with doubled inner quotes, or an unquoted run without commas
# or quotes. Every field is matched together with the comma before it (a comma is prepended
# to the line), so no match is empty and empty fields are kept.
# The possessive runs keep long quoted fields from growing the stack.
_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,"]*)'
_N = len(EXPORT_COLUMNS)
_LINE_SHAPE = rf"^(?:,{_FIELD}){{{_N}}}\z"

# Strict text forms of the typed columns; casts alone would accept surrounding spaces.
_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _typed(text: Column, sql_type: str) -> tuple[Column, Column]:
    """(typed value, parse ok) for one field's text; a null field is ok and null."""
    if sql_type == "string":
        return text, F.lit(True)
    if sql_type in ("int", "bigint"):
        pattern = _INTEGER
    elif sql_type == "double":
        pattern = _DECIMAL
    elif sql_type == "date":
        pattern = _DATE
    else:
        raise ValueError(sql_type)
    value = F.when(text.rlike(pattern), text.try_cast(sql_type))
    ok = text.isNull() | value.isNotNull()
    return value, ok


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``clean`` (the line without a trailing CR), ``kind`` and the typed loan columns.

    ``kind`` is ``header`` for line 1, ``empty`` for an empty line, ``valid`` for a record that
    parses, and ``quarantined`` for every other line.
    """
    clean = F.regexp_replace(F.col("line"), r"\r\z", "")
    staged = lines.withColumn("clean", clean).withColumn(
        "_fields",
        F.when(
            F.concat(F.lit(","), F.col("clean")).rlike(_LINE_SHAPE),
            F.regexp_extract_all(F.concat(F.lit(","), F.col("clean")), F.lit("," + _FIELD), 1),
        ),
    )
    # Unquote every field once, as one array expression: "" is null, a quoted field loses its
    # outer quotes and its doubled inner quotes.
    texts = F.transform(
        F.col("_fields"),
        lambda f: F.when(f == F.lit(""), F.lit(None).cast("string"))
        .when(f.startswith('"'), F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"'))
        .otherwise(f),
    )
    # Generated as one row a line, not as a plain column: a filter on the parsed values would otherwise be
    # pushed below the parsing and split the line again for every column it looks at.
    staged = staged.select("file_name", "line_no", "line", "clean", F.explode(F.array(texts)).alias("_texts"))
    values, oks = [], []
    for i, (name, sql_type) in enumerate(EXPORT_COLUMNS):
        text = F.get(F.col("_texts"), i)
        value, ok = _typed(text, sql_type)
        values.append(value.alias(name))
        oks.append(ok)
    all_ok = F.col("_texts").isNotNull()
    for ok in oks:
        all_ok = all_ok & ok
    kind = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(F.col("clean") == F.lit(""), F.lit("empty"))
        .when(all_ok, F.lit("valid"))
        .otherwise(F.lit("quarantined"))
    )
    return staged.select(
        "file_name", "line_no", "line", "clean", kind.alias("kind"), *values
    )


def valid_records(classified: DataFrame) -> DataFrame:
    """The accepted records: file_name, line_no and the 42 typed export columns."""
    return classified.filter(F.col("kind") == "valid").select(
        "file_name", F.col("line_no").cast("int").alias("line_no"),
        *[name for name, _ in EXPORT_COLUMNS],
    )


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Malformed non-empty, non-header lines with their file name, line number and text."""
    return classified.filter(F.col("kind") == "quarantined").select(
        "file_name", F.col("line_no").cast("int").alias("line_no"), "line"
    )


def load_summary(classified: DataFrame) -> DataFrame:
    """One row per export file: line count, header check and per-kind line counts."""
    kind = F.col("kind")
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(
            F.max(F.when(F.col("line_no") == 1, F.col("clean") == F.lit(EXPORT_HEADER))),
            F.lit(False),
        ).alias("header_ok"),
        F.count_if(kind == "valid").alias("valid"),
        F.count_if(kind == "quarantined").alias("quarantined"),
        F.count_if(kind == "empty").alias("empty"),
    )
