"""Per-base conservation tracks (POSITION databases) and keyed-table validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lociform.functions.contig import normalize_contig
from lociform.operators.intervals import expand_intervals
from lociform.plans.common import read_back, run_build, split_valid
from lociform.session import load_table, new_output_dir
from lociform.sinks.database import KIND_KEYS, DatabaseInfo, write_database
from lociform.sources.bedgraph import bedgraph_records
from lociform.sources.lines import select_files

TRACK_COLUMNS = ["genome", "_seq", "_pos", "score"]


def track_bases(lines: DataFrame, dedup: bool = True) -> tuple[DataFrame, DataFrame]:
    """``(genome, _seq, _pos, score)`` rows of bedGraph lines and their rejects."""
    rec = bedgraph_records(lines)
    kept, rejects = split_valid(rec, F.col("reject"))
    iv = kept.select("file", "line_no",
                     F.when(F.col("file").contains("grch37"), "hg19").otherwise("hg38").alias("genome"),
                     normalize_contig(F.col("chr")).alias("_seq"), "start", "end", "score")
    bases = expand_intervals(iv, ["genome", "_seq"], dedup=dedup)
    return bases, rejects


def _track_build(spark: SparkSession, tables_dir: str, regex: str, name: str,
                 out_dir: str | None, overwrite: bool) -> DataFrame:
    lines = select_files(load_table(spark, tables_dir, "track_lines"), regex)
    bases, rejects = track_bases(lines)
    db = bases.select(*TRACK_COLUMNS)
    info = {f"genome={g}": DatabaseInfo(name=name, genome=g, kind="POSITION")
            for g in ("hg19", "hg38")}
    result = run_build(spark, db, rejects, info, out_dir, name, group=["genome"],
                       overwrite=overwrite, clustered=True)
    return read_back(spark, result, TRACK_COLUMNS, group=["genome"])


# Reference SQL (DuckDB) for a per-base track database; {files} is a file-name pattern.
TRACK_DB_SQL = r"""
WITH rec AS (SELECT file, line_no, regexp_split_to_array(trim(line), '\s+') AS f FROM track_lines
             WHERE regexp_matches(file, '{files}')
               AND NOT regexp_matches(line, '^\s*(#|track\b|browser\b)')),
iv AS (SELECT file, line_no, CASE WHEN contains(file, 'grch37') THEN 'hg19' ELSE 'hg38' END AS genome,
              CASE WHEN regexp_replace(f[1], '^chr', '') = 'MT' THEN 'M'
                   ELSE regexp_replace(f[1], '^chr', '') END AS _seq,
              TRY_CAST(f[2] AS BIGINT) AS s, TRY_CAST(f[3] AS BIGINT) AS e,
              TRY_CAST(f[4] AS DOUBLE) AS score
       FROM rec WHERE len(f) >= 4 AND f[1] <> ''),
bases AS (SELECT file, line_no, genome, _seq, unnest(range(s, e)) AS _pos, score FROM iv
          WHERE s IS NOT NULL AND e IS NOT NULL AND score IS NOT NULL AND e > s),
ranked AS (SELECT *, row_number() OVER (PARTITION BY genome, _seq, _pos ORDER BY file, line_no) AS rn
           FROM bases)
SELECT genome, _seq, CAST(_pos AS INTEGER) AS _pos, score FROM ranked WHERE rn = 1
"""


PHYLOP_DB_SQL = TRACK_DB_SQL.replace("{files}", "^phylop100_(grch37|grch38)_")
PHASTCONS_DB_SQL = TRACK_DB_SQL.replace("{files}", "^phastcons100_grch38_")


def build_phylop_db(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    overwrite: bool = False) -> DataFrame:
    """Per-base phylogenetic conservation for hg38 and hg19, one POSITION database per genome."""
    return _track_build(spark, tables_dir, r"^phylop100_(grch37|grch38)_", "phylop",
                        out_dir, overwrite)


def build_phastcons_db(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       overwrite: bool = False) -> DataFrame:
    """Per-base conservation probability for hg38."""
    return _track_build(spark, tables_dir, r"^phastcons100_grch38_", "phastcons",
                        out_dir, overwrite)


def key_problems(df: DataFrame, kind: str) -> DataFrame:
    """``problem, <key>, n_rows``: one ``null`` row for all rows with a null key column,
    and one ``repeated`` row per key value held by more than one row."""
    keys = KIND_KEYS[kind]
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    tagged = df.select(any_null.alias("_null"),
                       *[F.when(~any_null, F.col(k)).alias(k) for k in keys])
    counts = tagged.groupBy("_null", *keys).agg(F.count(F.lit(1)).alias("n_rows"))
    return (counts.filter(F.col("_null") | (F.col("n_rows") > 1))
            .select(F.when(F.col("_null"), "null").otherwise("repeated").alias("problem"),
                    *keys, "n_rows"))


def import_keyed_table(df: DataFrame, kind: str, path: str, info: DatabaseInfo,
                       overwrite: bool = False) -> DataFrame:
    """Validate an already keyed table and write it as a database only when it is valid.

    Returns the problems found (materialised in the shared work folder); an
    empty result means the database was written to ``path``.
    """
    problems = key_problems(df, kind).checkpoint(eager=True)
    if problems.isEmpty():
        write_database(df, path, info, overwrite=overwrite)
    return problems


def import_keyed_parquet_db(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Validate the per-base phastCons rows (repeats kept) as a POSITION table before writing."""
    lines = select_files(load_table(spark, tables_dir, "track_lines"), r"^phastcons100_grch38_")
    bases, _ = track_bases(lines, dedup=False)
    table = bases.select("_seq", "_pos", "score")
    path = f"{out_dir or new_output_dir(spark, 'keyed_import')}/database"
    info = DatabaseInfo(name="phastcons_keyed", genome="hg38", kind="POSITION")
    return import_keyed_table(table, "POSITION", path, info)


