"""Reading corpus tables, keeping intermediate tables and splitting texts into words."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lociform.session import new_output_dir

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\x0b\f\r"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    The result has no lineage, so a lost executor costs no earlier step, and its size is
    known to the optimizer, which then chooses joins by it.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, limit: str = "4m") -> Iterator[None]:
    """Hand Python workers at most ``limit`` bytes of rows at once, in jobs that run within the block.

    By default a batch of long texts takes up to 64 MB, several times over in Spark and in the worker.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, limit)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def words(text: Column) -> Column:
    """The words of ``text``, split at white space; none for null or blank texts."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, "[ \\t-\\r]+")).otherwise(
        F.array().cast("array<string>"))
