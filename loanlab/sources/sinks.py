"""Report writers. Executors write the files; nothing is collected to the driver.

Ordered outputs are sorted with a range-partitioned ``orderBy`` before the write, so part
files read in name order follow the requested order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlab.session import fresh_output
from loanlab.sources.files import CSV_OPTIONS


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once: written as Parquet to a new folder called after ``name``, and read from there.
    It takes a fraction of the room that cached rows do."""
    path = fresh_output(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _key_text(c: str | Column) -> Column:
    column = F.col(c) if isinstance(c, str) else c
    return F.coalesce(column.cast("string"), F.lit(""))


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-column string DataFrame as text, one value per line, no header."""
    lines.write.mode(mode).text(path)


def column_text_sink(df: DataFrame, col: str, path: str, mode: str = "errorifexists") -> None:
    """Extract one column to a headerless text folder. Null is written as an empty line."""
    write_lines(df.select(_key_text(col).alias("value")), path, mode)


def count_tsv_sink(counts: DataFrame, key: str, path: str, order_by: str = "position",
                   count_col: str = "n", mode: str = "errorifexists") -> None:
    """Write ``key<TAB>count`` lines in ``order_by`` order, no header.

    The default mode refuses to write into an existing folder.
    """
    lines = counts.orderBy(order_by).select(
        F.concat(_key_text(key), F.lit("\t"), F.col(count_col).cast("string")).alias("value")
    )
    write_lines(lines, path, mode)


def csv_sink(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write CSV with a header; values keep their spaces, quotes are doubled and timestamps
    keep their microseconds."""
    times = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    df.write.mode(mode).options(**CSV_OPTIONS, timestampFormat=times + "XXX", timestampNTZFormat=times).csv(path)


def histogram_text_sink(hist: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``((lo,hi),n)`` lines with integer edges, no spaces, ascending ``bin_lo``."""
    lines = hist.orderBy("bin_lo").select(
        F.format_string(
            "((%d,%d),%d)", F.col("bin_lo").cast("long"), F.col("bin_hi").cast("long"),
            F.col("n").cast("long"),
        ).alias("value")
    )
    write_lines(lines, path, mode)


def share_text_sink(shares: DataFrame, key: str, path: str, sep: str = ", ",
                    share_col: str = "share", mode: str = "errorifexists") -> None:
    """Write ``key<sep>share`` lines at full double precision; a null key prints as ''."""
    lines = shares.select(
        F.concat(_key_text(key), F.lit(sep), F.col(share_col).cast("string")).alias("value")
    )
    write_lines(lines, path, mode)
