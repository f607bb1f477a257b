"""bedGraph score tracks: ``chr start end score``, 0-based half-open."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lociform.functions.keys import MAX_POSITION


def bedgraph_records(lines: DataFrame) -> DataFrame:
    """Parse track lines separated by any white space.

    Returns ``file, line_no, line, chr, start, end, score`` and ``reject``
    (null when the line is usable), which also names track, browser and comment
    lines.
    """
    f = F.split(F.trim(F.col("line")), r"\s+")
    start = F.get(f, 1).try_cast("bigint")
    end = F.get(f, 2).try_cast("bigint")
    score = F.get(f, 3).try_cast("double")
    reject = (F.when(F.col("line").rlike(r"^\s*(#|track\b|browser\b)"), F.lit("no data line"))
              .when(F.size(f) < 4, F.lit("fewer than 4 fields"))
              .when(start.isNull() | end.isNull(), F.lit("start or end is not an integer"))
              .when(score.isNull(), F.lit("score is not a number"))
              .when((start > MAX_POSITION) | (end > MAX_POSITION), F.lit("position too large"))
              .when(F.get(f, 0) == "", F.lit("no contig")))
    return lines.select("file", "line_no", "line", F.get(f, 0).alias("chr"),
                       start.alias("start"), end.alias("end"), score.alias("score"),
                       reject.alias("reject"))
