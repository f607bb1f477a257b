"""Keep the hg38 population-frequency databases current as VCF shard lines arrive.

Each micro-batch is parsed exactly like the batch build (records do not depend on their
file's header lines, so headers may arrive late), keyed and reduced to one row
per key.  The batch then:

1. stages its rows under ``staging/batch_id=<n>/cohort=<c>/_seq=<s>/_part=<p>``
   (overwritten when a batch is replayed after a restart), where a part is a
   range of ``PART_BASES`` positions;
2. upserts by key: for every part that it touched, all staged rows of the part
   are merged (the first row in input order wins) and the part's folder in the
   database is replaced by a dynamic partition overwrite; the manifests are
   refreshed, for which only new files are read.

Because the merge is recomputed from the staged rows, a replayed batch or a line
that is delivered again gives the same database, and the final result equals the
batch build whatever order the lines arrived in.  No state has to be kept for it.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lociform.functions.keys import KEY_COLUMNS
from lociform.operators.dedup import keep_first
from lociform.plans.common import ORDER
from lociform.plans.vcf_sources import POPV4_COLUMNS, popv4_rows
from lociform.sinks.database import DatabaseInfo, manifest_schema, read_manifest, write_manifest
from lociform.sinks.files import exists
from lociform.sources.lines import select_files
from lociform.streaming.annotate_stream import lines_not_in, read_line_stream, spread_lines

COHORTS = ("exomes", "genomes")
#: Positions that are merged and rewritten together.
PART_BASES = 1 << 23
PART = ["cohort", "_seq", "_part"]


def _upsert_batch(out_dir: str):
    staging, rejects, database = f"{out_dir}/staging", f"{out_dir}/rejects", f"{out_dir}/database"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = spread_lines(batch).persist()
        try:
            keyed, bad = popv4_rows(select_files(batch, r"^popv4_(exomes|genomes)_"))
            lines_not_in(bad, rejects, batch_id).write.mode("overwrite").parquet(
                f"{rejects}/batch_id={batch_id}")
            winners = keep_first(keyed.select(*POPV4_COLUMNS, *ORDER), ["cohort", *KEY_COLUMNS], ORDER)
            winners = winners.withColumn("_part", F.floor(F.col("_pos") / PART_BASES).cast("int"))
            # Without this each task would write a small file for every part of the genome.
            (winners.hint("rebalance", *PART).write.mode("overwrite").option("compression", "zstd")
             .partitionBy(*PART).parquet(f"{staging}/batch_id={batch_id}"))
        finally:
            batch.unpersist()
        _merge_parts(batch.sparkSession, winners.schema, batch_id)

    def _merge_parts(spark: SparkSession, schema: T.StructType, batch_id: int) -> None:
        # At most one row for each part of the genome and cohort.
        touched = spark.read.schema(schema).parquet(f"{staging}/batch_id={batch_id}").select(*PART)
        contigs = touched.groupBy("cohort", "_seq").agg(F.collect_set("_part").alias("parts")).collect()
        if not contigs:
            return
        # A filter on folder names, so that other parts are not read.
        wanted = reduce(or_, [(F.col("cohort") == r["cohort"]) & (F.col("_seq") == r["_seq"])
                              & F.col("_part").isin(r["parts"]) for r in contigs])
        staged = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
                                   ).option("basePath", staging).parquet(staging)
        merged = keep_first(staged.where(wanted).drop("batch_id"), [*PART, *KEY_COLUMNS[1:]], ORDER).select(
            *POPV4_COLUMNS, "_part")
        (merged.repartition(*PART).sortWithinPartitions(*PART, *KEY_COLUMNS[1:])
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("compression", "zstd").partitionBy(*PART).parquet(database))
        columns = [(f.name, f.dataType.simpleString()) for f in merged.schema if f.name not in ("cohort", "_part")]
        for c in sorted({r["cohort"] for r in contigs}):
            write_manifest(spark, f"{database}/cohort={c}",
                           DatabaseInfo(name=f"popv4_{c}", genome="hg38"), columns, keep_known=True)
    return handle


def start_popv4_stream(spark: SparkSession, landing: str, out_dir: str,
                       available_now: bool = True, files_per_trigger: int = 1000) -> StreamingQuery:
    """Upsert popv4 rows into ``<out_dir>/database`` micro-batch by micro-batch."""
    writer = (read_line_stream(spark, landing, files_per_trigger).writeStream
              .foreachBatch(_upsert_batch(out_dir))
              .option("checkpointLocation", f"{out_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="60 seconds")
    return writer.start()


def read_popv4_database(spark: SparkSession, out_dir: str) -> DataFrame:
    """The streamed databases as they stand, typed by their manifests."""
    path = f"{out_dir}/database"
    roots = [f"{path}/cohort={c}" for c in COHORTS if exists(f"{path}/cohort={c}/_manifest.json")]
    schema = manifest_schema(read_manifest(roots[0]))
    schema = T.StructType([T.StructField("cohort", T.StringType()), *schema.fields])
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(*POPV4_COLUMNS)
