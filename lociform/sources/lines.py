"""Line tables: ``(file string, line_no long, line string)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lociform.sources.gzip_lines import read_gzip_lines

LINE_COLUMNS = ["file", "line_no", "line"]
#: Names that do not end in "gz".
NOT_GZIP = "*{[!z],[!g]z}"


def select_files(lines: DataFrame, name_regex: str) -> DataFrame:
    """Keep the lines of files whose name matches ``name_regex``.

    A literal prefix of an anchored pattern is also applied as ``startswith``,
    which Parquet scans take as a pushed filter.
    """
    import re
    out = lines.filter(F.col("file").rlike(name_regex))
    m = re.match(r"\^([A-Za-z0-9_\-]+)", name_regex)
    if m and not re.match(r"[?*+{|]", name_regex[m.end():m.end() + 1] or "x"):
        out = out.filter(F.col("file").startswith(m.group(1)))
    return out


def strip_cr(line: Column) -> Column:
    """Remove a trailing carriage return (CRLF files)."""
    return F.regexp_replace(line, "\r$", "")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a line table with 1-based line numbers per file.

    Files may be plain or end in ``.bz2``, ``.gz`` or ``.bgz``. ``file`` is the file's name.

    Spark splits large files across tasks, so line numbers are rebuilt without
    sending a file to one task: each split's rows carry consecutive ids, the
    number of lines per split is counted, and running sums of those counts
    (one row per split, a small table) give each split's first line number.
    """
    raw = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", NOT_GZIP)
           .text(path, lineSep="\n")
           .select(F.col("_metadata.file_name").alias("file"),
                   F.col("_metadata.file_block_start").alias("_split"),
                   F.monotonically_increasing_id().alias("_id"),
                   F.col("value").alias("line")))
    raw = raw.union(read_gzip_lines(spark, path))
    splits = raw.groupBy("file", "_split").agg(F.min("_id").alias("_first"),
                                                F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    # Spark can't tell how many lines a gzip file has, and might broadcast the lines instead of their counts.
    return (raw.join(F.broadcast(splits.select("file", "_split", "_first", "_before")), ["file", "_split"])
            .select("file", (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"),
                    "line"))
