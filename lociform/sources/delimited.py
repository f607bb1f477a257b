"""Delimited text (TSV, CSV) from line tables, with one header per file.

Each file may carry its own header, so columns are found by name per file: the
header line of every file is located (one small row per file), joined back to
the data lines, and each wanted column is taken at its position in that file's
header.  Shards whose column order differs are therefore read correctly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# More header rows than this are not broadcast to the data lines.
MAX_BROADCAST_FILES = 200_000


def split_fields(line: Column, sep: str, quoted: bool = False) -> Column:
    """Fields of a line as ``array<string>``, however many there are.

    With ``quoted`` the line is read as CSV: a field in double quotes may hold the separator, and
    two quotes in it stand for one.
    """
    if not quoted:
        return F.split(line, re.escape(sep), -1)
    other = f"[^{re.escape(sep)}]*+"
    one = f'{re.escape(sep)}((?:"[^"]*+(?:""[^"]*+)*+")?+{other})'
    fields = F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(one), 1)
    return F.transform(fields, lambda x: F.when(
        x.rlike('(?s)^".*"$'), F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))
    ).otherwise(x))


def body_lines(lines: DataFrame, skip: int = 0, comment: str | None = None,
               strip_cr: bool = False) -> DataFrame:
    """Lines after the first ``skip`` of each file, without comment lines."""
    out = lines
    if strip_cr:
        out = out.withColumn("line", F.regexp_replace(F.col("line"), "\r$", ""))
    if skip:
        out = out.filter(F.col("line_no") > skip)
    if comment:
        out = out.filter(~F.col("line").startswith(comment))
    return out


def file_headers(body: DataFrame) -> DataFrame:
    """The first remaining line of each file: ``file, _hdr_no, _hdr``.

    The result has one row per file; its size is checked before it is
    broadcast to the data lines.
    """
    hdr = (body.groupBy("file")
           .agg(F.min("line_no").alias("_hdr_no"),
                F.min_by(F.col("line"), F.col("line_no")).alias("_hdr")))
    rows = hdr.limit(MAX_BROADCAST_FILES + 1).collect()
    if len(rows) > MAX_BROADCAST_FILES:
        return hdr
    spark = body.sparkSession
    return F.broadcast(spark.createDataFrame(rows, "file string, _hdr_no long, _hdr string"))


def header_names(headers: DataFrame, sep: str, quoted: bool = False) -> list[str]:
    """Union of header names over all files, in first-seen order (driver side, one row per file)."""
    names: list[str] = []
    for r in headers.select("_hdr").distinct().collect():
        text = r["_hdr"]
        fields = _split_py(text, sep, quoted)
        for n in fields:
            if n not in names:
                names.append(n)
    return names


def _split_py(text: str, sep: str, quoted: bool) -> list[str]:
    if quoted:
        import csv
        return next(csv.reader([text], delimiter=sep))
    return text.split(sep)


def with_header(lines: DataFrame, sep: str, skip: int = 0, comment: str | None = None,
                quoted: bool = False, strip_cr: bool = False,
                header: list[str] | None = None) -> tuple[DataFrame, list[str]]:
    """Data lines with ``_fields`` and ``_names`` (the file's header as an array).

    With ``header`` given, every remaining line is data and the names are the
    given ones.  Returns the frame and the driver-side list of column names.
    """
    body = body_lines(lines, skip, comment, strip_cr)
    if header is not None:
        names = F.array(*[F.lit(n) for n in header])
        out = body.withColumn("_names", names)
        out = out.withColumn("_fields", split_fields(F.col("line"), sep, quoted))
        return out, list(header)
    hdr = file_headers(body)
    names_py = header_names(hdr, sep, quoted)
    out = (body.join(hdr, "file")
           .filter(F.col("line_no") > F.col("_hdr_no"))
           .withColumn("_names", split_fields(F.col("_hdr"), sep, quoted))
           .withColumn("_fields", split_fields(F.col("line"), sep, quoted))
           .drop("_hdr", "_hdr_no"))
    return out, names_py


def field(name: str) -> Column:
    """The value of column ``name`` in a row of ``with_header`` output (by the file's header)."""
    idx = F.array_position(F.col("_names"), F.lit(name))
    return F.when(idx > 0, F.get(F.col("_fields"), (idx - 1).cast("int")))


def field_at(position: int) -> Column:
    """The value at a 1-based column position."""
    return F.get(F.col("_fields"), position - 1)


def null_if(c: Column, null: str | None = ".") -> Column:
    """The source's null spelling becomes null."""
    if null is None:
        return c
    return F.when(c != F.lit(null), c)


def _typed(value: Column, spark_type: str, null: str | None) -> Column:
    v = null_if(F.when(value != "", value), null)
    return v if spark_type == "string" else v.try_cast(spark_type)


def read_delimited(lines: DataFrame, sep: str = "\t", null: str | None = ".",
                   comment: str | None = None, schema: dict[str, str] | None = None,
                   quoted: bool = False, skip: int = 0, strip_cr: bool = False) -> DataFrame:
    """Delimited text with a header line per file (shards may order columns differently).

    Returns ``file, line_no`` and one column per header name (union over
    files), typed by ``schema`` (text by default); ``null`` and empty fields
    are null.
    """
    body, names = with_header(lines, sep, skip, comment, quoted, strip_cr)
    schema = schema or {}
    return body.select("file", "line_no",
                       *[_typed(field(n), schema.get(n, "string"), null).alias(n) for n in names])


def read_headerless(lines: DataFrame, names: list[str], sep: str = "\t", comment: str | None = "#",
                    schema: dict[str, str] | None = None, null: str | None = ".",
                    skip: int = 0) -> DataFrame:
    """Delimited text without a header: columns named by position; comment lines skipped."""
    body = body_lines(lines, skip, comment).withColumn("_fields", split_fields(F.col("line"), sep))
    schema = schema or {}
    return body.select("file", "line_no",
                       *[_typed(field_at(i + 1), schema.get(n, "string"), null).alias(n)
                         for i, n in enumerate(names)])


def read_after_preamble(lines: DataFrame, skip: int, names: list[str], sep: str = "\t",
                        schema: dict[str, str] | None = None) -> DataFrame:
    """Skip the first ``skip`` lines of every file, whatever they hold, then read by ``names``."""
    return read_headerless(lines, names, sep, comment=None, schema=schema, null=None, skip=skip)
