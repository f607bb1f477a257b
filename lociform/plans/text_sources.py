"""Build jobs for delimited score and mitochondrial sources, and the generic importer.

All readers work on line tables.  Columns are found either by position (for
headerless files) or by name through each file's own header line.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lociform.functions.keys import KEY_COLUMNS
from lociform.functions.text import (clean_allele, clean_nbsp, list_literal, locus_position,
                                     percent_to_fraction)
from lociform.operators.dedup import keep_best
from lociform.plans.common import (INPUT_ORDER, KEYED_DATABASE_SQL, key_records, locus_reject, read_back,
                                   run_build, split_valid, unique_by_key)
from lociform.operators.columns import parse_column_spec
from lociform.session import load_table
from lociform.sinks.database import DatabaseInfo
from lociform.sources.delimited import body_lines, field, split_fields, with_header
from lociform.sources.lines import select_files


@dataclass(frozen=True)
class Col:
    """An output column: ``source`` (name, or 1-based position) read as ``spark_type``."""
    name: str
    source: str | int | None = None
    spark_type: str = "string"

    @property
    def src(self) -> str | int:
        return self.source if self.source is not None else self.name


def _value(raw: Column, spark_type: str, null: str | None) -> Column:
    v = F.when(raw != "", raw)
    if null is not None:
        v = F.when(v != F.lit(null), v)
    return v if spark_type == "string" else v.try_cast(spark_type)


def read_columns(lines: DataFrame, cols: Sequence[Col], sep: str = "\t",
                 comment: str | None = None, skip: int = 0, header: bool = True,
                 null: str | None = ".", quoted: bool = False, strip_cr: bool = False,
                 line_fix=None, contig: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed columns from delimited lines, plus rejects for lines that do not parse.

    With ``header`` the first remaining line of every file names its columns and
    named sources are looked up in it; positional sources always work.  ``contig``
    is the contig of files that have no column for it.
    """
    if line_fix is not None:
        lines = lines.withColumn("line", line_fix(F.col("line")))
    if header:
        body, _ = with_header(lines, sep, skip, comment, quoted, strip_cr)
    else:
        body = body_lines(lines, skip, comment, strip_cr)
        body = body.withColumn("_fields", split_fields(F.col("line"), sep, quoted))
    need = max([c.src for c in cols if isinstance(c.src, int)] or [0])
    values, missing = {}, []
    for c in cols:
        raw = F.get(F.col("_fields"), c.src - 1) if isinstance(c.src, int) else field(c.src)
        values[c.name] = _value(raw, c.spark_type, null)
        if c.name in ("chr", "pos", "ref", "alt"):
            missing.append(raw.isNull())
    if contig is not None:
        values["chr"] = F.lit(contig)
    reject = F.when(F.size("_fields") < F.lit(need), F.lit("too few fields"))
    if header:
        reject = reject.when(F.size("_fields") < F.size("_names"), F.lit("too few fields"))
    for c in cols:
        if c.spark_type != "string":
            raw = F.get(F.col("_fields"), c.src - 1) if isinstance(c.src, int) else field(c.src)
            bad = (raw.isNotNull() & (raw != "") & (raw != F.lit(null or "\u0000"))
                   & values[c.name].isNull())
            reject = reject.when(bad, F.lit(f"{c.name} is not {c.spark_type}"))
    rows = body.select("file", "line_no", "line", *[v.alias(k) for k, v in values.items()],
                       reject.alias("_bad"))
    rows = rows.withColumn("allele_index", F.lit(1))
    return split_valid(rows, F.coalesce(F.col("_bad"),
                                        locus_reject(F.col("chr"), F.col("pos"))))


def _finish(rows: DataFrame, rejects: DataFrame, columns: Sequence[str], upper: bool,
            group: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    keyed = key_records(rows.drop("_bad"), upper=upper)
    return unique_by_key(keyed, columns, group=group), rejects


def _build(spark, db, rejects, info, out_dir, name, overwrite, columns, group=()):
    result = run_build(spark, db, rejects, info, out_dir, name, group=group, overwrite=overwrite)
    return read_back(spark, result, columns, group=group)


# ---------------------------------------------------------------- genome-wide scores

WHOLE_GENOME_COLUMNS = ["genome", *KEY_COLUMNS, "score", "phred"]


def whole_genome_database(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    lines = select_files(lines, r"^whole_genome_snv_(grch37|grch38)_")
    rows, rejects = read_columns(
        lines, [Col("chr", 1), Col("pos", 2, "bigint"), Col("ref", 3), Col("alt", 4),
                Col("score", 5, "float"), Col("phred", 6, "float")],
        comment="#", header=False)
    rows = rows.withColumn("genome", F.when(F.col("file").contains("grch37"), "hg19")
                           .otherwise("hg38"))
    return _finish(rows, rejects, WHOLE_GENOME_COLUMNS, upper=False, group=["genome"])


# Reference SQL (DuckDB) for the genome-wide score databases.
WHOLE_GENOME_DB_SQL = KEYED_DATABASE_SQL.format(records="""
WITH raw AS (SELECT file, line_no, string_split(line, chr(9)) AS f FROM score_lines
             WHERE regexp_matches(file, '^whole_genome_snv_(grch37|grch38)_')
               AND NOT starts_with(line, '#')),
records AS (SELECT file, line_no, 1 AS allele_index,
                   CASE WHEN contains(file, 'grch37') THEN 'hg19' ELSE 'hg38' END AS genome,
                   f[1] AS chr, TRY_CAST(f[2] AS BIGINT) AS pos,
                   nullif(nullif(f[3], ''), '.') AS ref, nullif(nullif(f[4], ''), '.') AS alt,
                   TRY_CAST(nullif(nullif(f[5], ''), '.') AS FLOAT) AS score,
                   TRY_CAST(nullif(nullif(f[6], ''), '.') AS FLOAT) AS phred
            FROM raw
            WHERE len(f) >= 6 AND f[1] <> '' AND TRY_CAST(f[2] AS BIGINT) >= 0
              AND (nullif(nullif(f[5], ''), '.') IS NULL OR TRY_CAST(f[5] AS FLOAT) IS NOT NULL)
              AND (nullif(nullif(f[6], ''), '.') IS NULL OR TRY_CAST(f[6] AS FLOAT) IS NOT NULL))""",
    order=INPUT_ORDER, group="genome,", columns="genome, _seq, _pos, _del, _ins, score, phred")


def build_whole_genome_db(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          overwrite: bool = False) -> DataFrame:
    """Genome-wide deleteriousness scores for hg38 and hg19 (raw and scaled, float32)."""
    db, rejects = whole_genome_database(load_table(spark, tables_dir, "score_lines"))
    info = {f"genome={g}": DatabaseInfo(name="whole_genome", version="0.0.1", genome=g)
            for g in ("hg19", "hg38")}
    return _build(spark, db, rejects, info, out_dir, "whole_genome", overwrite,
                  WHOLE_GENOME_COLUMNS, ["genome"])


LM_COLUMNS = [*KEY_COLUMNS, "score"]


def lm_conservation_database(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    lines = select_files(lines, r"^lm_conservation_grch38_")
    rows, rejects = read_columns(
        lines, [Col("chr", 1), Col("pos", 2, "bigint"), Col("ref", 3), Col("alt", 4),
                Col("score", 5, "float")], comment="#", header=False)
    return _finish(rows, rejects, LM_COLUMNS, upper=False)


# Reference SQL (DuckDB) for the language-model conservation database.
LM_CONSERVATION_DB_SQL = KEYED_DATABASE_SQL.format(records="""
WITH raw AS (SELECT file, line_no, string_split(line, chr(9)) AS f FROM score_lines
             WHERE starts_with(file, 'lm_conservation_grch38_') AND NOT starts_with(line, '#')),
records AS (SELECT file, line_no, 1 AS allele_index, f[1] AS chr, TRY_CAST(f[2] AS BIGINT) AS pos,
                   nullif(nullif(f[3], ''), '.') AS ref, nullif(nullif(f[4], ''), '.') AS alt,
                   TRY_CAST(nullif(nullif(f[5], ''), '.') AS FLOAT) AS score
            FROM raw
            WHERE len(f) >= 5 AND f[1] <> '' AND TRY_CAST(f[2] AS BIGINT) >= 0
              AND (nullif(nullif(f[5], ''), '.') IS NULL OR TRY_CAST(f[5] AS FLOAT) IS NOT NULL))""",
    order=INPUT_ORDER, group="", columns="_seq, _pos, _del, _ins, score")


def build_lm_conservation_db(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             overwrite: bool = False) -> DataFrame:
    """hg38 language-model conservation scores (float32)."""
    db, rejects = lm_conservation_database(load_table(spark, tables_dir, "score_lines"))
    return _build(spark, db, rejects, DatabaseInfo("lm_conservation", genome="hg38"), out_dir,
                  "lm_conservation", overwrite, LM_COLUMNS)


COMBINED_DEL_COLUMNS = [*KEY_COLUMNS, "score"]


def combined_del_database(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    lines = select_files(lines, r"^combined_del_grch38_")
    rows, rejects = read_columns(
        lines, [Col("chr", 1), Col("pos", 2, "bigint"), Col("ref", 3), Col("alt", 4),
                Col("score", 8, "double")], comment="#", header=False)
    return _finish(rows, rejects, COMBINED_DEL_COLUMNS, upper=False)


# Reference SQL (DuckDB) for the combined deleteriousness database.
COMBINED_DEL_DB_SQL = KEYED_DATABASE_SQL.format(records="""
WITH raw AS (SELECT file, line_no, string_split(line, chr(9)) AS f FROM score_lines
             WHERE starts_with(file, 'combined_del_grch38_') AND NOT starts_with(line, '#')),
records AS (SELECT file, line_no, 1 AS allele_index, f[1] AS chr, TRY_CAST(f[2] AS BIGINT) AS pos,
                   nullif(nullif(f[3], ''), '.') AS ref, nullif(nullif(f[4], ''), '.') AS alt,
                   TRY_CAST(nullif(nullif(f[8], ''), '.') AS DOUBLE) AS score
            FROM raw
            WHERE len(f) >= 8 AND f[1] <> '' AND TRY_CAST(f[2] AS BIGINT) >= 0
              AND (nullif(nullif(f[8], ''), '.') IS NULL OR TRY_CAST(f[8] AS DOUBLE) IS NOT NULL))""",
    order=INPUT_ORDER, group="", columns="_seq, _pos, _del, _ins, score")


def build_combined_del_db(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          overwrite: bool = False) -> DataFrame:
    """hg38 combined deleteriousness scores from headerless 8-column files (double)."""
    db, rejects = combined_del_database(load_table(spark, tables_dir, "score_lines"))
    return _build(spark, db, rejects, DatabaseInfo("combined_del", genome="hg38"), out_dir,
                  "combined_del", overwrite, COMBINED_DEL_COLUMNS)


MISSENSE_PATH_COLUMNS = [*KEY_COLUMNS, "am_pathogenicity", "am_class"]
# Column names of the missense pathogenicity files, supplied because the
# files' own header sits inside a skipped preamble.
MISSENSE_PATH_NAMES = ["chr", "pos", "ref", "alt", "genome", "uniprot_id", "transcript_id",
                       "protein_variant", "am_pathogenicity", "am_class"]


# Reference SQL (DuckDB) for the missense pathogenicity database.
MISSENSE_PATH_DB_SQL = KEYED_DATABASE_SQL.format(records="""
WITH raw AS (SELECT file, line_no, string_split(line, chr(9)) AS f FROM score_lines
             WHERE starts_with(file, 'missense_path_grch38_') AND line_no > 4),
records AS (SELECT file, line_no, 1 AS allele_index, nullif(f[1], '') AS chr,
                   TRY_CAST(nullif(f[2], '') AS BIGINT) AS pos,
                   upper(nullif(f[3], '')) AS ref, upper(nullif(f[4], '')) AS alt,
                   TRY_CAST(nullif(f[9], '') AS FLOAT) AS am_pathogenicity, nullif(f[10], '') AS am_class
            FROM raw
            WHERE len(f) >= 10 AND nullif(f[1], '') IS NOT NULL
              AND TRY_CAST(nullif(f[2], '') AS BIGINT) >= 0
              AND (nullif(f[9], '') IS NULL OR TRY_CAST(f[9] AS FLOAT) IS NOT NULL))""",
    order=INPUT_ORDER, group="", columns="_seq, _pos, _del, _ins, am_pathogenicity, am_class")


def missense_path_database(lines: DataFrame, preamble: int = 4) -> tuple[DataFrame, DataFrame]:
    lines = select_files(lines, r"^missense_path_grch38_")
    rows, rejects = read_columns(
        lines, [Col("chr", 1), Col("pos", 2, "bigint"), Col("ref", 3), Col("alt", 4),
                Col("am_pathogenicity", 9, "float"), Col("am_class", 10)],
        skip=preamble, header=False, null=None)
    return _finish(rows, rejects, MISSENSE_PATH_COLUMNS, upper=True)


def build_missense_path_db(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           overwrite: bool = False) -> DataFrame:
    """hg38 missense pathogenicity: four preamble lines skipped, score and class kept."""
    db, rejects = missense_path_database(load_table(spark, tables_dir, "score_lines"))
    return _build(spark, db, rejects, DatabaseInfo("missense_path", genome="hg38"), out_dir,
                  "missense_path", overwrite, MISSENSE_PATH_COLUMNS)


ENSEMBLE_COLUMNS = [*KEY_COLUMNS, "REVEL"]


def ensemble_missense_database(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    lines = select_files(lines, r"^ensemble_missense_")
    f = F.split(F.col("line"), ",", -1)
    # Lines whose position, ref or alt is the literal '.' are dropped first.
    placeholder = (F.get(f, 2) == ".") | (F.get(f, 3) == ".") | (F.get(f, 4) == ".")
    dropped = lines.filter((F.col("line_no") > 1) & placeholder).select(
        "file", "line_no", "line", F.lit("placeholder position or allele").alias("reason"))
    kept_lines = lines.filter(~((F.col("line_no") > 1) & F.coalesce(placeholder, F.lit(False))))
    rows, rejects = read_columns(
        kept_lines, [Col("chr", 1), Col("pos", 3, "int"), Col("ref", 4), Col("alt", 5),
                     Col("REVEL", 8, "double")], sep=",", skip=1, header=False)
    db, rejects = _finish(rows, rejects, ENSEMBLE_COLUMNS, upper=True)
    return db, rejects.unionByName(dropped)


# Reference SQL (DuckDB) for the ensemble missense database.
ENSEMBLE_MISSENSE_DB_SQL = KEYED_DATABASE_SQL.format(records="""
WITH raw AS (SELECT file, line_no, string_split(line, ',') AS f FROM score_lines
             WHERE starts_with(file, 'ensemble_missense_') AND line_no > 1),
records AS (SELECT file, line_no, 1 AS allele_index, nullif(nullif(f[1], ''), '.') AS chr,
                   TRY_CAST(nullif(nullif(f[3], ''), '.') AS INTEGER) AS pos,
                   upper(nullif(nullif(f[4], ''), '.')) AS ref, upper(nullif(nullif(f[5], ''), '.')) AS alt,
                   TRY_CAST(nullif(nullif(f[8], ''), '.') AS DOUBLE) AS REVEL
            FROM raw
            WHERE NOT coalesce(f[3] = '.' OR f[4] = '.' OR f[5] = '.', false)
              AND len(f) >= 8 AND nullif(nullif(f[1], ''), '.') IS NOT NULL
              AND TRY_CAST(nullif(nullif(f[3], ''), '.') AS INTEGER) >= 0
              AND (nullif(nullif(f[8], ''), '.') IS NULL OR TRY_CAST(f[8] AS DOUBLE) IS NOT NULL))""",
    order=INPUT_ORDER, group="", columns="_seq, _pos, _del, _ins, REVEL")


def build_ensemble_missense_db(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               overwrite: bool = False) -> DataFrame:
    """hg38 ensemble missense scores from the CSV, positioned by its hg38 column."""
    db, rejects = ensemble_missense_database(load_table(spark, tables_dir, "score_lines"))
    return _build(spark, db, rejects, DatabaseInfo("ensemble_missense", genome="hg38"), out_dir,
                  "ensemble_missense", overwrite, ENSEMBLE_COLUMNS)


VARITY_SCORES = ["VARITY_R", "VARITY_ER", "VARITY_R_LOO", "VARITY_ER_LOO"]
VARITY_COLUMNS = [*KEY_COLUMNS, *VARITY_SCORES]


def varity_database(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    lines = select_files(lines, r"^varity_like_")
    cols = [Col("chr", 1), Col("pos", 2, "int"), Col("ref", 3), Col("alt", 4)]
    cols += [Col(n, 9 + i, "double") for i, n in enumerate(VARITY_SCORES)]
    rows, rejects = read_columns(lines, cols, skip=1, header=False)
    return _finish(rows, rejects, VARITY_COLUMNS, upper=True)


# Reference SQL (DuckDB) for the missense effect score database.
VARITY_DB_SQL = KEYED_DATABASE_SQL.format(records="""
WITH raw AS (SELECT file, line_no, string_split(line, chr(9)) AS f FROM score_lines
             WHERE starts_with(file, 'varity_like_') AND line_no > 1),
typed AS (SELECT file, line_no, f,
                 [nullif(nullif(f[9], ''), '.'), nullif(nullif(f[10], ''), '.'),
                  nullif(nullif(f[11], ''), '.'), nullif(nullif(f[12], ''), '.')] AS s
          FROM raw),
records AS (SELECT file, line_no, 1 AS allele_index, nullif(nullif(f[1], ''), '.') AS chr,
                   TRY_CAST(nullif(nullif(f[2], ''), '.') AS INTEGER) AS pos,
                   upper(nullif(nullif(f[3], ''), '.')) AS ref, upper(nullif(nullif(f[4], ''), '.')) AS alt,
                   TRY_CAST(s[1] AS DOUBLE) AS VARITY_R, TRY_CAST(s[2] AS DOUBLE) AS VARITY_ER,
                   TRY_CAST(s[3] AS DOUBLE) AS VARITY_R_LOO, TRY_CAST(s[4] AS DOUBLE) AS VARITY_ER_LOO
            FROM typed
            WHERE len(f) >= 12 AND nullif(nullif(f[1], ''), '.') IS NOT NULL
              AND TRY_CAST(nullif(nullif(f[2], ''), '.') AS INTEGER) >= 0
              AND list_bool_and(list_transform(s, lambda v: v IS NULL OR TRY_CAST(v AS DOUBLE) IS NOT NULL)))""",
    order=INPUT_ORDER, group="", columns="_seq, _pos, _del, _ins, VARITY_R, VARITY_ER, VARITY_R_LOO, VARITY_ER_LOO")


def build_varity_db(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    overwrite: bool = False) -> DataFrame:
    """Missense effect scores from columns 1-4 and 9-12 of the prediction file."""
    db, rejects = varity_database(load_table(spark, tables_dir, "score_lines"))
    return _build(spark, db, rejects, DatabaseInfo("varity", genome="hg38"), out_dir,
                  "varity", overwrite, VARITY_COLUMNS)


MUTATION_PRED_COLUMNS = [*KEY_COLUMNS, "trees_deleterious", "trees_benign", "prediction"]


def mutation_pred_database(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    lines = select_files(lines, r"^mutation_pred_grch37_")
    rows, rejects = read_columns(
        lines, [Col("chr", "#chromosome"), Col("pos", "position", "bigint"), Col("ref"),
                Col("alt"), Col("trees_deleterious", spark_type="int"),
                Col("trees_benign", spark_type="int"), Col("prediction")],
        comment="%", header=True)
    keyed = key_records(rows.drop("_bad"), upper=False)
    slim = keyed.select(*MUTATION_PRED_COLUMNS, "file", "line_no")
    best = keep_best(slim, KEY_COLUMNS, "trees_deleterious", ["file", "line_no"])
    return best.select(*MUTATION_PRED_COLUMNS), rejects


# Reference SQL (DuckDB) for the disease-causing prediction database.
MUTATION_PRED_DB_SQL = KEYED_DATABASE_SQL.format(records="""
WITH l AS (SELECT file, line_no, line FROM score_lines
           WHERE starts_with(file, 'mutation_pred_grch37_') AND NOT starts_with(line, '%')),
h AS (SELECT file, arg_min(line, line_no) AS hdr, min(line_no) AS hno FROM l GROUP BY file),
d AS (SELECT l.file, l.line_no, string_split(l.line, chr(9)) AS f, string_split(h.hdr, chr(9)) AS n
      FROM l JOIN h USING (file) WHERE l.line_no > h.hno),
v AS (SELECT file, line_no, len(f) AS nf, len(n) AS nn,
             nullif(nullif(f[list_position(n, '#chromosome')], ''), '.') AS chr,
             nullif(nullif(f[list_position(n, 'position')], ''), '.') AS pos_t,
             nullif(nullif(f[list_position(n, 'ref')], ''), '.') AS ref,
             nullif(nullif(f[list_position(n, 'alt')], ''), '.') AS alt,
             nullif(nullif(f[list_position(n, 'trees_deleterious')], ''), '.') AS td_t,
             nullif(nullif(f[list_position(n, 'trees_benign')], ''), '.') AS tb_t,
             nullif(nullif(f[list_position(n, 'prediction')], ''), '.') AS prediction
      FROM d),
records AS (SELECT file, line_no, 1 AS allele_index, chr, TRY_CAST(pos_t AS BIGINT) AS pos, ref, alt,
                   TRY_CAST(td_t AS INTEGER) AS trees_deleterious,
                   TRY_CAST(tb_t AS INTEGER) AS trees_benign, prediction
            FROM v
            WHERE nf >= nn AND chr IS NOT NULL AND TRY_CAST(pos_t AS BIGINT) >= 0
              AND (td_t IS NULL OR TRY_CAST(td_t AS INTEGER) IS NOT NULL)
              AND (tb_t IS NULL OR TRY_CAST(tb_t AS INTEGER) IS NOT NULL))""",
    order="trees_deleterious IS NULL, trees_deleterious DESC, file, line_no", group="",
    columns="_seq, _pos, _del, _ins, trees_deleterious, trees_benign, prediction")


def build_mutation_pred_db(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           overwrite: bool = False) -> DataFrame:
    """hg19 disease-causing predictions: the most deleterious prediction per variant."""
    db, rejects = mutation_pred_database(load_table(spark, tables_dir, "score_lines"))
    return _build(spark, db, rejects, DatabaseInfo("mutation_pred", genome="hg19"), out_dir,
                  "mutation_pred", overwrite, MUTATION_PRED_COLUMNS)


SPLICE_CONSENSUS_COLUMNS = ["genome", *KEY_COLUMNS, "ada_score", "rf_score"]


def splice_consensus_database(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    lines = select_files(lines, r"^splice_consensus_")
    body, _ = with_header(lines, "\t")
    val = {n: F.when((field(n) != ".") & (field(n) != ""), field(n))
           for n in ["chr", "pos", "ref", "alt", "hg38_chr", "hg38_pos", "ada_score", "rf_score"]}
    per_genome = []
    for genome, chrom, pos in (("hg19", "chr", "pos"), ("hg38", "hg38_chr", "hg38_pos")):
        six = [val[chrom], val[pos], val["ref"], val["alt"], val["ada_score"], val["rf_score"]]
        complete = F.lit(True)
        for v in six:
            complete = complete & v.isNotNull()
        per_genome.append(body.select(
            "file", "line_no", "line", F.lit(genome).alias("genome"),
            val[chrom].alias("chr"), val[pos].try_cast("bigint").alias("pos"),
            val["ref"].alias("ref"), val["alt"].alias("alt"),
            val["ada_score"].try_cast("double").alias("ada_score"),
            val["rf_score"].try_cast("double").alias("rf_score"),
            F.lit(1).alias("allele_index"),
            F.when(~complete, F.lit(f"missing {genome} field"))
             .when(F.size("_fields") < F.size("_names"), F.lit("too few fields"))
             .when(val[pos].try_cast("bigint").isNull(), F.lit("position is not an integer"))
             .alias("_bad")))
    rows = per_genome[0].unionByName(per_genome[1])
    kept, rejects = split_valid(rows, F.coalesce(F.col("_bad"),
                                                 locus_reject(F.col("chr"), F.col("pos"))))
    return _finish(kept, rejects, SPLICE_CONSENSUS_COLUMNS, upper=True, group=["genome"])


# Reference SQL (DuckDB) for the splice-consensus databases (one per assembly).
SPLICE_CONSENSUS_DB_SQL = KEYED_DATABASE_SQL.format(records="""
WITH l AS (SELECT file, line_no, line FROM score_lines WHERE starts_with(file, 'splice_consensus_')),
h AS (SELECT file, arg_min(line, line_no) AS hdr, min(line_no) AS hno FROM l GROUP BY file),
d AS (SELECT l.file, l.line_no, string_split(l.line, chr(9)) AS f, string_split(h.hdr, chr(9)) AS n
      FROM l JOIN h USING (file) WHERE l.line_no > h.hno),
v AS (SELECT file, line_no, len(f) AS nf, len(n) AS nn,
             nullif(nullif(f[list_position(n, 'chr')], ''), '.') AS c19,
             nullif(nullif(f[list_position(n, 'pos')], ''), '.') AS p19,
             nullif(nullif(f[list_position(n, 'hg38_chr')], ''), '.') AS c38,
             nullif(nullif(f[list_position(n, 'hg38_pos')], ''), '.') AS p38,
             nullif(nullif(f[list_position(n, 'ref')], ''), '.') AS r,
             nullif(nullif(f[list_position(n, 'alt')], ''), '.') AS a,
             nullif(nullif(f[list_position(n, 'ada_score')], ''), '.') AS ada,
             nullif(nullif(f[list_position(n, 'rf_score')], ''), '.') AS rf
      FROM d),
both_sets AS (SELECT file, line_no, nf, nn, 'hg19' AS genome, c19 AS chr, p19 AS pos_t, r, a, ada, rf FROM v
              UNION ALL
              SELECT file, line_no, nf, nn, 'hg38' AS genome, c38 AS chr, p38 AS pos_t, r, a, ada, rf FROM v),
records AS (SELECT file, line_no, 1 AS allele_index, genome, chr, TRY_CAST(pos_t AS BIGINT) AS pos,
                   upper(r) AS ref, upper(a) AS alt, TRY_CAST(ada AS DOUBLE) AS ada_score,
                   TRY_CAST(rf AS DOUBLE) AS rf_score
            FROM both_sets
            WHERE chr IS NOT NULL AND pos_t IS NOT NULL AND r IS NOT NULL AND a IS NOT NULL
              AND ada IS NOT NULL AND rf IS NOT NULL AND nf >= nn
              AND TRY_CAST(pos_t AS BIGINT) >= 0)""",
    order=INPUT_ORDER, group="genome,",
    columns="genome, _seq, _pos, _del, _ins, ada_score, rf_score")


def build_splice_consensus_db(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              overwrite: bool = False) -> DataFrame:
    """Splice-consensus scores in hg19 and hg38 from one file with both coordinate sets."""
    db, rejects = splice_consensus_database(load_table(spark, tables_dir, "score_lines"))
    info = {f"genome={g}": DatabaseInfo("splice_consensus", genome=g) for g in ("hg19", "hg38")}
    return _build(spark, db, rejects, info, out_dir, "splice_consensus", overwrite,
                  SPLICE_CONSENSUS_COLUMNS, ["genome"])


# ---------------------------------------------------------------- mitochondrial sources

MITO_COHORT_COLUMNS = [*KEY_COLUMNS, "counts_hom", "AF_hom", "counts_het", "AF_het"]


def mito_cohort_database(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    lines = select_files(lines, r"^mito_cohort_")
    body, _ = with_header(lines, "\t")
    alleles = list_literal(field("alleles"))
    pos = locus_position(field("locus"))
    rows = body.select(
        "file", "line_no", "line", F.lit("M").alias("chr"), pos.cast("bigint").alias("pos"),
        F.get(alleles, 0).alias("ref"), F.get(alleles, 1).alias("alt"),
        field("counts_hom").try_cast("int").alias("counts_hom"),
        field("AF_hom").try_cast("double").alias("AF_hom"),
        field("counts_het").try_cast("int").alias("counts_het"),
        field("AF_het").try_cast("double").alias("AF_het"),
        F.lit(1).alias("allele_index"),
        F.when(F.size("_fields") < F.size("_names"), F.lit("too few fields"))
         .when(alleles.isNull() | (F.size(alleles) < 2), F.lit("alleles is not a list of two or more"))
         .alias("_bad"))
    kept, rejects = split_valid(rows, F.coalesce(F.col("_bad"),
                                                 locus_reject(F.col("chr"), F.col("pos"))))
    return _finish(kept, rejects, MITO_COHORT_COLUMNS, upper=True)


def build_mito_cohort_db(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         overwrite: bool = False) -> DataFrame:
    """Mitochondrial cohort variants from locus and allele-list columns."""
    db, rejects = mito_cohort_database(load_table(spark, tables_dir, "mito_lines"))
    return _build(spark, db, rejects, DatabaseInfo("mito_cohort", genome="hg38"), out_dir,
                  "mito_cohort", overwrite, MITO_COHORT_COLUMNS)


MITO_DISEASE_COLUMNS = [*KEY_COLUMNS, "homoplasmy", "heteroplasmy", "disease", "diseasestatus",
                        "pubmed_ids", "gbcnt", "gbfreq", "gbfreq_frac"]
MITO_POLY_COLUMNS = [*KEY_COLUMNS, "locus_type", "gbcnt", "gbfreq", "curated_refs",
                     "gbfreq_frac"]


def _mito_feed(lines: DataFrame, text_cols: Sequence[str],
               columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    cols = [Col("pos", "pos", "int"), Col("ref"), Col("alt"), Col("gbcnt", spark_type="int"),
            Col("gbfreq", spark_type="float"), Col("_gbfreq_d", "gbfreq", "double")]
    cols += [Col(c) for c in text_cols]
    rows, rejects = read_columns(lines, cols, header=True, null=None, line_fix=clean_nbsp,
                                 contig="M")
    rows = rows.withColumns({
        "ref": F.coalesce(clean_allele(F.col("ref")), F.lit("")),
        "alt": F.coalesce(clean_allele(F.col("alt")), F.lit("")),
        "gbfreq_frac": percent_to_fraction(F.col("_gbfreq_d")),
    })
    return _finish(rows, rejects, columns, upper=True)


def mito_disease_database(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    lines = select_files(lines, r"^mito_disease_")
    return _mito_feed(lines, ["homoplasmy", "heteroplasmy", "disease", "diseasestatus",
                              "pubmed_ids"], MITO_DISEASE_COLUMNS)


def mito_polymorphisms_database(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    lines = select_files(lines, r"^mito_polymorphisms_")
    return _mito_feed(lines, ["locus_type", "curated_refs"], MITO_POLY_COLUMNS)


def _build_version(spark: SparkSession) -> str:
    import datetime
    return f"0.0.1-{datetime.date.today():%Y%m%d}"


def build_mito_disease_db(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          overwrite: bool = False) -> DataFrame:
    """Mitochondrial disease variants: spaces fixed, gap alleles emptied, frequency as fraction."""
    db, rejects = mito_disease_database(load_table(spark, tables_dir, "mito_lines"))
    info = DatabaseInfo("mito_disease", version=_build_version(spark), genome="hg38")
    return _build(spark, db, rejects, info, out_dir, "mito_disease", overwrite,
                  MITO_DISEASE_COLUMNS)


def build_mito_polymorphisms_db(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                overwrite: bool = False) -> DataFrame:
    """Mitochondrial polymorphisms, cleaned like the disease feed."""
    db, rejects = mito_polymorphisms_database(load_table(spark, tables_dir, "mito_lines"))
    info = DatabaseInfo("mito_polymorphisms", version=_build_version(spark), genome="hg38")
    return _build(spark, db, rejects, info, out_dir, "mito_polymorphisms", overwrite,
                  MITO_POLY_COLUMNS)


MITO_POPFREQ_COLUMNS = [*KEY_COLUMNS, "filters", "AC_hom", "AC_het", "AF_hom", "AF_het", "AN",
                        "max_observed_heteroplasmy"]


def mito_popfreq_database(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    lines = select_files(lines, r"^mito_popfreq_")
    rows, rejects = read_columns(
        lines, [Col("chr", "chromosome"), Col("pos", "position", "int"), Col("ref"), Col("alt"),
                Col("filters"), Col("AC_hom", spark_type="int"), Col("AC_het", spark_type="int"),
                Col("AF_hom", spark_type="double"), Col("AF_het", spark_type="double"),
                Col("AN", spark_type="int"),
                Col("max_observed_heteroplasmy", spark_type="double")], header=True, null=None)
    return _finish(rows, rejects, MITO_POPFREQ_COLUMNS, upper=True)


# Reference SQL (DuckDB) for the mitochondrial population-frequency database.
MITO_POPFREQ_DB_SQL = KEYED_DATABASE_SQL.format(records="""
WITH l AS (SELECT file, line_no, line FROM mito_lines WHERE starts_with(file, 'mito_popfreq_')),
h AS (SELECT file, arg_min(line, line_no) AS hdr, min(line_no) AS hno FROM l GROUP BY file),
d AS (SELECT l.file, l.line_no, string_split(l.line, chr(9)) AS f, string_split(h.hdr, chr(9)) AS n
      FROM l JOIN h USING (file) WHERE l.line_no > h.hno),
v AS (SELECT file, line_no, len(f) AS nf, len(n) AS nn,
             nullif(f[list_position(n, 'chromosome')], '') AS chr,
             nullif(f[list_position(n, 'position')], '') AS pos_t,
             nullif(f[list_position(n, 'ref')], '') AS ref, nullif(f[list_position(n, 'alt')], '') AS alt,
             nullif(f[list_position(n, 'filters')], '') AS filters,
             nullif(f[list_position(n, 'AC_hom')], '') AS ach, nullif(f[list_position(n, 'AC_het')], '') AS acz,
             nullif(f[list_position(n, 'AF_hom')], '') AS afh, nullif(f[list_position(n, 'AF_het')], '') AS afz,
             nullif(f[list_position(n, 'AN')], '') AS an,
             nullif(f[list_position(n, 'max_observed_heteroplasmy')], '') AS moh
      FROM d),
records AS (SELECT file, line_no, 1 AS allele_index, chr, TRY_CAST(pos_t AS INTEGER) AS pos,
                   upper(ref) AS ref, upper(alt) AS alt, filters,
                   TRY_CAST(ach AS INTEGER) AS AC_hom, TRY_CAST(acz AS INTEGER) AS AC_het,
                   TRY_CAST(afh AS DOUBLE) AS AF_hom, TRY_CAST(afz AS DOUBLE) AS AF_het,
                   TRY_CAST(an AS INTEGER) AS AN, TRY_CAST(moh AS DOUBLE) AS max_observed_heteroplasmy
            FROM v
            WHERE nf >= nn AND chr IS NOT NULL AND TRY_CAST(pos_t AS INTEGER) >= 0
              AND (ach IS NULL OR TRY_CAST(ach AS INTEGER) IS NOT NULL)
              AND (acz IS NULL OR TRY_CAST(acz AS INTEGER) IS NOT NULL)
              AND (afh IS NULL OR TRY_CAST(afh AS DOUBLE) IS NOT NULL)
              AND (afz IS NULL OR TRY_CAST(afz AS DOUBLE) IS NOT NULL)
              AND (an IS NULL OR TRY_CAST(an AS INTEGER) IS NOT NULL)
              AND (moh IS NULL OR TRY_CAST(moh AS DOUBLE) IS NOT NULL))""",
    order=INPUT_ORDER, group="",
    columns="_seq, _pos, _del, _ins, filters, AC_hom, AC_het, AF_hom, AF_het, AN, "
            "max_observed_heteroplasmy")


def build_mito_popfreq_db(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          overwrite: bool = False) -> DataFrame:
    """Mitochondrial population frequencies keyed from chromosome and position columns."""
    db, rejects = mito_popfreq_database(load_table(spark, tables_dir, "mito_lines"))
    return _build(spark, db, rejects, DatabaseInfo("mito_popfreq", genome="hg38"), out_dir,
                  "mito_popfreq", overwrite, MITO_POPFREQ_COLUMNS)


# ---------------------------------------------------------------- any delimited file

def import_delimited(lines: DataFrame, sep: str = "\t", null: str | None = None,
                     comment: str | None = None, skip: int = 0,
                     header: Sequence[str] | None = None, specs: Sequence[str] = (),
                     exclude: Sequence[str] = (), upper: bool = True) -> tuple[DataFrame, DataFrame]:
    """Any delimited text with chr, pos, ref and alt to keyed rows.

    Specs rename and cast; unlisted columns stay, typed by one pass over their
    values: int when every value fits int32, else double when numeric, else text.
    """
    body, names = with_header(lines, sep, skip, comment, header=list(header) if header else None)
    parsed = {s: parse_column_spec(s) for s in specs}
    by_source = {src: (tgt, typ) for src, tgt, typ in parsed.values()}
    raw = {n: _value(field(n), "string", null) for n in names if n not in exclude}
    untyped = [n for n in raw if by_source.get(n, (None, None))[1] is None
               and by_source.get(n, (n,))[0] not in ("chr", "ref", "alt")]
    types: dict[str, str] = {}
    if untyped:
        probe = body.select(*[
            F.struct(
                F.bool_and(raw[n].isNull() | raw[n].try_cast("int").isNotNull()).alias("i"),
                F.bool_and(raw[n].isNull() | raw[n].try_cast("double").isNotNull()).alias("d"))
            .alias(f"c{i}") for i, n in enumerate(untyped)])
        stats = probe.agg(*[F.struct(F.bool_and(f"c{i}.i").alias("i"), F.bool_and(f"c{i}.d").alias("d"))
                            .alias(f"c{i}") for i in range(len(untyped))]).first()
        for i, n in enumerate(untyped):
            s = stats[f"c{i}"]
            types[n] = "int" if s["i"] is not False else ("double" if s["d"] is not False else "string")
    out_cols, payload = {}, []
    for n, v in raw.items():
        tgt, typ = by_source.get(n, (n, None))
        typ = "bigint" if tgt == "pos" else typ or types.get(n, "string")
        out_cols[tgt] = v if typ == "string" else v.try_cast(typ)
        if tgt not in ("chr", "pos", "ref", "alt"):
            payload.append(tgt)
    rows = body.select("file", "line_no", "line", *[v.alias(k) for k, v in out_cols.items()],
                       F.lit(1).alias("allele_index"),
                       F.when(F.size("_fields") < F.size("_names"), F.lit("too few fields"))
                       .alias("_bad"))
    kept, rejects = split_valid(rows, F.coalesce(F.col("_bad"),
                                                 locus_reject(F.col("chr"), F.col("pos"))))
    return _finish(kept, rejects, [*KEY_COLUMNS, *payload], upper=upper)


def import_delimited_db(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        table: str = "mito_lines", file_regex: str = r"^mito_popfreq_",
                        sep: str = "\t", null: str | None = None, comment: str | None = None,
                        skip: int = 0, header: Sequence[str] | None = None,
                        specs: Sequence[str] = ("chromosome/chr:TEXT", "position/pos:INT32"),
                        exclude: Sequence[str] = (), genome: str = "hg38",
                        name: str = "imported", force: bool = False) -> DataFrame:
    """Turn any delimited text file into a keyed variant database (renames, types, exclusions)."""
    lines = select_files(load_table(spark, tables_dir, table), file_regex)
    db, rejects = import_delimited(lines, sep, null, comment, skip, header, specs, exclude)
    return _build(spark, db, rejects, DatabaseInfo(name, genome=genome), out_dir, name, force,
                  db.columns)
