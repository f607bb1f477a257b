"""Annotate a user's VCF lines as they arrive, against fixed hg38 databases.

Line files ``(file, line_no, line)`` land in a folder as Parquet.  Every micro-batch is
parsed, split into alleles and keyed, and looks up only its own keys in the databases.  Its
rows are written to a folder of their own, ``<out>/batch_id=<n>``, which a replay after a
restart replaces, so that the output has every allele once.

A line that was delivered before (same file and line number) is recognised by the rows in the
output.  The stream therefore keeps no state that grows with the lines seen.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lociform.plans.annotate import Source, annotate_many
from lociform.plans.samples import keyed_sample_alleles
from lociform.sinks import files

LINE_SCHEMA = "file string, line_no long, line string"


def read_line_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1000) -> DataFrame:
    """A stream of line-table rows from Parquet files dropped into ``landing``."""
    return (spark.readStream.schema(LINE_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger).parquet(landing))


def spread_lines(batch: DataFrame) -> DataFrame:
    """The lines of a micro-batch dealt out evenly, as a large file that has landed may be a single row group.

    Copies of a line stay together, so that dropping them needs no other shuffle.
    """
    return batch.repartition("file", "line_no")


def lines_not_in(lines: DataFrame, path: str, batch_id: int) -> DataFrame:
    """The distinct ``lines`` of which no batch but ``batch_id`` has left rows below ``path``.

    Only rows of the same range of file names are read, by the statistics of the Parquet files.
    """
    lines = lines.dropDuplicates(["file", "line_no"])
    first, last = lines.agg(F.min("file"), F.max("file")).first()
    if first is None or not files.exists(path):
        return lines
    earlier = lines.sparkSession.read.schema("file string, line_no long, batch_id long").parquet(path)
    seen = earlier.where((F.col("batch_id") != batch_id) & F.col("file").between(first, last))
    return lines.join(seen, ["file", "line_no"], "left_anti")


def _annotate_batch(sources: Sequence[Source], out_path: str, genome: str) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = spread_lines(batch).persist()
        try:
            alleles = keyed_sample_alleles(lines_not_in(batch, out_path, batch_id))
            annotated = annotate_many(batch.sparkSession, alleles, sources, genome)
            annotated.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")
        finally:
            batch.unpersist()
    return handle


def start_annotation_stream(spark: SparkSession, landing: str, sources: Sequence[Source],
                            out_path: str, checkpoint: str, available_now: bool = True,
                            files_per_trigger: int = 1000, genome: str = "hg38") -> StreamingQuery:
    """Start the stream; with ``available_now`` it processes what has landed and stops.

    The output has one row per allele with the columns ``<prefix>_<column>`` of every source.
    """
    writer = (read_line_stream(spark, landing, files_per_trigger).writeStream
              .foreachBatch(_annotate_batch(sources, out_path, genome))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def read_annotations(spark: SparkSession, out_path: str) -> DataFrame:
    """The output of the annotation stream so far."""
    return spark.read.parquet(out_path).drop("batch_id")
