"""Where jobs put the files they write.

Jobs write databases, rejects and reports below the session's checkpoint
folder (``spark.checkpoint.dir``), which on a cluster must be a shared
filesystem.  A local session without one gets a fresh temporary folder; a
cluster session without one is an error, because a machine-local folder would
not be visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from lociform.sinks import files

# Tables up to this size may be shuffled once to use all cores.
SMALL_TABLE = 1 << 30


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for job outputs, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is unset; set it to a shared folder for job outputs"
            )
        root = tempfile.mkdtemp(prefix="lociform-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, below the work root, for one job run."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder (reliable checkpoint)."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    A lost executor then costs no earlier step, and Spark knows the table's size when it plans joins.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table ``<tables_dir>/<name>.parquet``.

    Line tables are parsed with CPU-heavy expressions.  The rows of a table up to
    ``SMALL_TABLE`` bytes, which may be a single row group, are spread over the
    cores; larger ones are read as they are split.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    df = spark.read.parquet(path)
    return spread_small_scan(df) if files.size(path) <= SMALL_TABLE else df


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism when its scan has fewer partitions."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
