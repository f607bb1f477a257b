"""Shared steps of the build jobs: validate, key, deduplicate, write."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lociform.functions.keys import KEY_COLUMNS, MAX_POSITION, POSITION_KEY_COLUMNS, add_variant_key
from lociform.operators.dedup import keep_first
from lociform.session import new_output_dir
from lociform.sinks.database import DatabaseInfo, manifest_schema, read_manifest, write_database

REJECT_SCHEMA = "file string, line_no long, line string, reason string"
ORDER = ["file", "line_no", "allele_index"]


def locus_reject(chrom: Column, pos: Column) -> Column:
    """Reason a record cannot be keyed, or null."""
    return (F.when(chrom.isNull() | (F.length(chrom) == 0), F.lit("no contig"))
            .when(pos.isNull(), F.lit("position is not an integer"))
            .when(pos < 0, F.lit("negative position"))
            .when(pos > MAX_POSITION, F.lit("position too large")))


def split_valid(records: DataFrame, reject: Column) -> tuple[DataFrame, DataFrame]:
    """``(kept, rejects)`` by a reason column that is null for kept rows."""
    tagged = records.withColumn("_reason", reject)
    kept = tagged.filter(F.col("_reason").isNull()).drop("_reason")
    rejects = tagged.filter(F.col("_reason").isNotNull()).select(
        "file", "line_no", "line", F.col("_reason").alias("reason"))
    return kept, rejects


def key_records(records: DataFrame, upper: bool, chrom: str = "chr", pos: str = "pos",
                ref: str = "ref", alt: str = "alt") -> DataFrame:
    """Replace raw ``chr, pos, ref, alt`` by the variant key (alleles upper-cased if asked)."""
    r, a = F.col(ref), F.col(alt)
    if upper:
        r, a = F.upper(r), F.upper(a)
    out = add_variant_key(records, F.col(chrom), F.col(pos), r, a)
    return out.drop(*[c for c in (chrom, pos, ref, alt) if c not in KEY_COLUMNS])


def unique_by_key(keyed: DataFrame, columns: Sequence[str], group: Sequence[str] = (),
                  key: Sequence[str] = KEY_COLUMNS, order: Sequence[str] = ORDER) -> DataFrame:
    """One row per ``group + key``, the first by input order; ``columns`` in that order."""
    order = [c for c in order if c in keyed.columns]
    payload = [c for c in columns if c not in (*group, *key)]
    slim = keyed.select(*group, *key, *payload, *order)
    return keep_first(slim, [*group, *key], order).select(*columns)


@dataclass
class BuildResult:
    """Where a build job wrote its outputs."""
    path: str
    roots: list[str]
    rejects_path: str
    schema: T.StructType


def run_build(spark: SparkSession, database: DataFrame, rejects: DataFrame,
              info: DatabaseInfo | dict[str, DatabaseInfo], out_dir: str | None,
              name: str, group: Sequence[str] = (), overwrite: bool = False,
              clustered: bool = False) -> BuildResult:
    """Write the database(s) and the rejects of one build job."""
    out = out_dir or new_output_dir(spark, name)
    db_path = f"{out}/database"
    roots = write_database(database, db_path, info, group=group, overwrite=overwrite,
                           clustered=clustered)
    rejects_path = f"{out}/rejects"
    rejects.write.mode("overwrite").option("compression", "zstd").parquet(rejects_path)
    return BuildResult(db_path, roots, rejects_path, database.schema)


def read_back(spark: SparkSession, result: BuildResult, columns: Sequence[str],
              group: Sequence[str] = ()) -> DataFrame:
    """The written database(s) as one DataFrame with the manifest types, in ``columns`` order."""
    if not result.roots:
        return spark.createDataFrame([], result.schema).select(*columns)
    schema = manifest_schema(read_manifest(result.roots[0]))
    schema = T.StructType([*(T.StructField(g, T.StringType()) for g in group), *schema.fields])
    return (spark.read.schema(schema).option("basePath", result.path)
            .parquet(result.path).select(*columns))


def position_key(chrom: Column, base: Column) -> dict[str, Column]:
    """``_seq, _pos`` for a 0-based base position (no shift)."""
    from lociform.functions.contig import normalize_contig
    return {"_seq": normalize_contig(chrom), "_pos": base.cast("int")}


__all__ = ["BuildResult", "ORDER", "POSITION_KEY_COLUMNS", "REJECT_SCHEMA", "key_records",
           "locus_reject", "position_key", "read_back", "run_build", "split_valid", "unique_by_key"]


# Reference SQL (DuckDB) for keyed build jobs.  ``{records}`` is a WITH clause
# ending in a ``records`` relation with file, line_no, allele_index, chr, pos,
# ref, alt and the payload; the key is derived exactly as documented for the
# variant key and the first row by ``{order}`` is kept per key.
INPUT_ORDER = "file, line_no, allele_index"

KEYED_DATABASE_SQL = """
{records},
_k1 AS (SELECT *, coalesce(ref, '') AS _r, coalesce(alt, '') AS _a,
               least(length(coalesce(ref, '')), length(coalesce(alt, ''))) AS _m FROM records),
_k2 AS (SELECT *, coalesce(list_position(list_transform(range(1, _m + 1),
               lambda i: substr(_r, i::INTEGER, 1) <> substr(_a, i::INTEGER, 1)), true) - 1, _m) AS _p
        FROM _k1),
_k3 AS (SELECT *, substr(_r, _p + 1) AS _rr, substr(_a, _p + 1) AS _ar FROM _k2),
_k4 AS (SELECT *, least(length(_rr), length(_ar)) AS _m2 FROM _k3),
_k5 AS (SELECT *, coalesce(list_position(list_transform(range(1, _m2 + 1),
               lambda i: substr(reverse(_rr), i::INTEGER, 1) <> substr(reverse(_ar), i::INTEGER, 1)),
               true) - 1, _m2) AS _s FROM _k4),
keyed AS (SELECT *,
          CASE WHEN regexp_replace(chr, '^chr', '') = 'MT' THEN 'M'
               ELSE regexp_replace(chr, '^chr', '') END AS _seq,
          CAST(pos - 1 + _p AS INTEGER) AS _pos,
          CAST(length(_rr) - _s AS INTEGER) AS _del,
          substr(_ar, 1, length(_ar) - _s) AS _ins
          FROM _k5),
ranked AS (SELECT *, row_number() OVER (PARTITION BY {group} _seq, _pos, _del, _ins
                                        ORDER BY {order}) AS _rn FROM keyed)
SELECT {columns} FROM ranked WHERE _rn = 1
"""
