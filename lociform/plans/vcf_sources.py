"""Build jobs for VCF sources: clinical, somatic, population frequency, cohort.

Each job reads the source's record lines, splits ALT lists into one row per
allele (slicing per-allele INFO lists), keys the alleles, keeps one row per key
and writes the database(s) with a manifest and a rejects table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lociform.functions.keys import KEY_COLUMNS
from lociform.functions.stats import masked_allele_balance, null_empty_histogram
from lociform.functions.text import strip_commas
from lociform.operators.columns import SPEC_TYPES
from lociform.operators.dedup import first_per_id, keep_first
from lociform.operators.joins import maybe_broadcast
from lociform.plans.common import (INPUT_ORDER, KEYED_DATABASE_SQL, ORDER, BuildResult, key_records, read_back,
                                   run_build, split_valid, unique_by_key)
from lociform.session import load_table, stored
from lociform.sinks.database import DatabaseInfo, write_database
from lociform.sources.lines import read_text_lines, select_files
from lociform.sources.vcf import (VCF_TYPES, InfoField, allele_slice, cast_value, extract_info, file_dates,
                                  info_definitions, split_alleles, vcf_records)


def vcf_allele_rows(lines: DataFrame, fields: Sequence[InfoField],
                    keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """``(rows, rejects)``: one row per ALT allele with ``chr, pos, ref, alt`` and the INFO fields.

    ``keep`` names other VCF columns to carry (``ID``, ``FILTER``).
    """
    rec = vcf_records(lines)
    kept, rejects = split_valid(rec, F.col("reject"))
    rows = split_alleles(kept.drop("reject"))
    rows = extract_info(rows, list(fields))
    rows = rows.select("file", "line_no", "allele_index",
                       F.col("CHROM").alias("chr"), F.col("POS").alias("pos"),
                       F.col("REF").alias("ref"), F.col("ALT").alias("alt"),
                       *keep, *[f.column for f in fields])
    return rows, rejects


# ---------------------------------------------------------------- clinical

CLINICAL_FIELDS = ["CLNDN", "CLNREVSTAT", "CLNSIG", "CLNSIGCONF", "ONCDN", "ONC", "ONCREVSTAT",
                   "ONCCONF", "SCIDN", "SCI", "SCIREVSTAT", "ORIGIN"]
# Review-status fields whose commas are removed before import.
CLINICAL_COMMA_FREE = ["CLNREVSTAT", "ONCREVSTAT", "SCIREVSTAT"]
CLINICAL_BASE_VERSION = "0.0.2"


def clinical_database(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows, rejects = vcf_allele_rows(lines, [InfoField(k, ".") for k in CLINICAL_FIELDS])
    rows = rows.withColumns({k: strip_commas(F.col(k)) for k in CLINICAL_COMMA_FREE})
    keyed = key_records(rows, upper=True)
    return unique_by_key(keyed, [*KEY_COLUMNS, *CLINICAL_FIELDS]), rejects


# Reference SQL (DuckDB) for the clinical database.
CLINICAL_DB_SQL = KEYED_DATABASE_SQL.format(records="""
WITH raw AS (SELECT file, line_no, string_split(line, chr(9)) AS f FROM clinical_vcf
             WHERE NOT starts_with(line, '#')),
rec AS (SELECT file, line_no, f[1] AS chr, TRY_CAST(f[2] AS BIGINT) AS pos, upper(f[4]) AS ref,
               string_split(CASE WHEN f[5] = '.' THEN '' ELSE upper(f[5]) END, ',') AS alts,
               nullif(nullif(f[8], ''), '.') AS info
        FROM raw
        WHERE len(f) >= 8 AND f[1] NOT IN ('', '.') AND TRY_CAST(f[2] AS BIGINT) >= 0),
records AS (SELECT file, line_no, i AS allele_index, chr, pos, ref, alts[i] AS alt,
                   nullif(nullif(regexp_extract(info, '(?:^|;)CLNDN=([^;]*)', 1), ''), '.') AS CLNDN,
                   replace(nullif(nullif(regexp_extract(info, '(?:^|;)CLNREVSTAT=([^;]*)', 1), ''), '.'), ',', '') AS CLNREVSTAT,
                   nullif(nullif(regexp_extract(info, '(?:^|;)CLNSIG=([^;]*)', 1), ''), '.') AS CLNSIG,
                   nullif(nullif(regexp_extract(info, '(?:^|;)CLNSIGCONF=([^;]*)', 1), ''), '.') AS CLNSIGCONF,
                   nullif(nullif(regexp_extract(info, '(?:^|;)ONCDN=([^;]*)', 1), ''), '.') AS ONCDN,
                   nullif(nullif(regexp_extract(info, '(?:^|;)ONC=([^;]*)', 1), ''), '.') AS ONC,
                   replace(nullif(nullif(regexp_extract(info, '(?:^|;)ONCREVSTAT=([^;]*)', 1), ''), '.'), ',', '') AS ONCREVSTAT,
                   nullif(nullif(regexp_extract(info, '(?:^|;)ONCCONF=([^;]*)', 1), ''), '.') AS ONCCONF,
                   nullif(nullif(regexp_extract(info, '(?:^|;)SCIDN=([^;]*)', 1), ''), '.') AS SCIDN,
                   nullif(nullif(regexp_extract(info, '(?:^|;)SCI=([^;]*)', 1), ''), '.') AS SCI,
                   replace(nullif(nullif(regexp_extract(info, '(?:^|;)SCIREVSTAT=([^;]*)', 1), ''), '.'), ',', '') AS SCIREVSTAT,
                   nullif(nullif(regexp_extract(info, '(?:^|;)ORIGIN=([^;]*)', 1), ''), '.') AS ORIGIN
            FROM rec, range(1, len(alts) + 1) t(i))""",
    order=INPUT_ORDER, group="", columns="_seq, _pos, _del, _ins, " + ", ".join(CLINICAL_FIELDS))


def release_version(lines: DataFrame, base: str) -> str:
    """``<base>-<first ##fileDate without dashes>`` over the files (one row per file)."""
    dates = [r["file_date"] for r in file_dates(lines).orderBy("file").collect() if r["file_date"]]
    if not dates:
        import datetime
        return f"{base}-{datetime.date.today():%Y%m%d}"
    return f"{base}-{dates[0]}"


def build_clinical_db(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      overwrite: bool = False) -> DataFrame:
    """hg38 clinical-significance database: twelve clinical INFO fields, versioned by file date."""
    lines = load_table(spark, tables_dir, "clinical_vcf")
    db, rejects = clinical_database(lines)
    info = DatabaseInfo(name="clinical", version=release_version(lines, CLINICAL_BASE_VERSION),
                        genome="hg38", description="Clinical significance of variants",
                        title="Clinical significance", labels=("clinical",),
                        column_descriptions=header_descriptions(lines, CLINICAL_FIELDS))
    result = run_build(spark, db, rejects, info, out_dir, "clinical", overwrite=overwrite)
    return read_back(spark, result, db.columns)


# ---------------------------------------------------------------- somatic

SOMATIC_COLUMNS = ["dataset", "genome", *KEY_COLUMNS, "ID", "TIER", "sample_count"]


def somatic_database(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    lines = select_files(lines, r"^somatic_(screens|noncoding)_(grch37|grch38)_")
    rec = vcf_records(lines).withColumns({
        "dataset": F.regexp_extract("file", r"^somatic_([a-z]+)_", 1),
        "genome": F.when(F.col("file").contains("_grch37_"), "hg19").otherwise("hg38"),
    })
    kept, rejects = split_valid(rec, F.col("reject"))
    # The first usable record of every ID per dataset and genome, by file then line.
    firsts = first_per_id(kept.drop("reject"), ["dataset", "genome"], "ID", ["file", "line_no"])
    rows = split_alleles(firsts)
    count_key = F.when(F.col("dataset") == "screens", F.lit("GENOME_SCREEN_SAMPLE_COUNT"))
    rows = extract_info(rows, [InfoField("TIER"),
                               InfoField("GENOME_SCREEN_SAMPLE_COUNT", "1", "int", "_screen_n"),
                               InfoField("SAMPLE_COUNT", "1", "int", "_noncoding_n")])
    rows = rows.withColumn("sample_count", F.when(count_key.isNotNull(), F.col("_screen_n"))
                           .otherwise(F.col("_noncoding_n")))
    rows = rows.select("file", "line_no", "allele_index", "dataset", "genome",
                       F.col("CHROM").alias("chr"), F.col("POS").alias("pos"),
                       F.col("REF").alias("ref"), F.col("ALT").alias("alt"),
                       "ID", "TIER", "sample_count")
    keyed = key_records(rows, upper=True)
    return unique_by_key(keyed, SOMATIC_COLUMNS, group=["dataset", "genome"]), rejects


# Reference SQL (DuckDB) for the four somatic databases.
SOMATIC_DB_SQL = KEYED_DATABASE_SQL.format(records="""
WITH raw AS (SELECT file, line_no, string_split(line, chr(9)) AS f,
                    regexp_extract(file, '^somatic_([a-z]+)_', 1) AS dataset,
                    CASE WHEN contains(file, '_grch37_') THEN 'hg19' ELSE 'hg38' END AS genome
             FROM somatic_vcf
             WHERE regexp_matches(file, '^somatic_(screens|noncoding)_(grch37|grch38)_')
               AND NOT starts_with(line, '#')),
firsts AS (SELECT *, row_number() OVER (PARTITION BY dataset, genome, nullif(nullif(f[3], ''), '.')
                                        ORDER BY file, line_no) AS _first FROM raw),
rec AS (SELECT file, line_no, dataset, genome, f[1] AS chr, TRY_CAST(f[2] AS BIGINT) AS pos,
               upper(f[4]) AS ref, nullif(nullif(f[3], ''), '.') AS "ID",
               string_split(CASE WHEN f[5] = '.' THEN '' ELSE upper(f[5]) END, ',') AS alts,
               nullif(nullif(f[8], ''), '.') AS info
        FROM firsts
        WHERE _first = 1 AND len(f) >= 8 AND f[1] NOT IN ('', '.') AND TRY_CAST(f[2] AS BIGINT) >= 0),
records AS (SELECT file, line_no, i AS allele_index, dataset, genome, chr, pos, ref, alts[i] AS alt, "ID",
                   nullif(nullif(regexp_extract(info, '(?:^|;)TIER=([^;]*)', 1), ''), '.') AS "TIER",
                   TRY_CAST(nullif(nullif(regexp_extract(info,
                       CASE WHEN dataset = 'screens' THEN '(?:^|;)GENOME_SCREEN_SAMPLE_COUNT=([^;]*)'
                            ELSE '(?:^|;)SAMPLE_COUNT=([^;]*)' END, 1), ''), '.') AS INTEGER) AS sample_count
            FROM rec, range(1, len(alts) + 1) t(i))""",
    order=INPUT_ORDER, group="dataset, genome,",
    columns='dataset, genome, _seq, _pos, _del, _ins, "ID", "TIER", sample_count')


def build_somatic_db(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     overwrite: bool = False) -> DataFrame:
    """Four somatic databases (screens, noncoding x hg19, hg38); first record of each mutation ID."""
    lines = load_table(spark, tables_dir, "somatic_vcf")
    db, rejects = somatic_database(lines)
    info = {f"dataset={d}/genome={g}": DatabaseInfo(
                name=f"somatic_{d}", version="0.0.1", genome=g,
                description=f"Somatic mutations, {d}")
            for d in ("screens", "noncoding") for g in ("hg19", "hg38")}
    result = run_build(spark, db, rejects, info, out_dir, "somatic", group=["dataset", "genome"],
                       overwrite=overwrite)
    return read_back(spark, result, SOMATIC_COLUMNS, group=["dataset", "genome"])


# ---------------------------------------------------------------- population frequencies

POPV4_POPS = ["afr", "amr", "asj", "eas", "fin", "mid", "nfe", "sas"]
POPV4_FIELDS = (
    [InfoField("AF", "A", "float"), InfoField("AC", "A", "int"), InfoField("AN", "1", "int"),
     InfoField("nhomalt", "A", "int")]
    + [f for p in POPV4_POPS for f in (InfoField(f"AF_{p}", "A", "float"),
                                       InfoField(f"AC_{p}", "A", "int"))]
    + [InfoField("AF_remaining", "A", "float"), InfoField("AC_grpmax", "A", "int"),
       InfoField("AN_grpmax", "A", "int"), InfoField("AF_grpmax", "A", "float"),
       InfoField("AF_XY", "A", "float"), InfoField("AC_XY", "A", "int"),
       InfoField("AN_XY", "1", "int")]
    + [InfoField(h, "A", "string") for h in
       ("ab_hist_alt_bin_freq", "age_hist_het_bin_freq", "age_hist_hom_bin_freq")]
)
POPV4_COLUMNS = (["cohort", *KEY_COLUMNS, "FILTER"] + [f.column for f in POPV4_FIELDS]
                 + ["ab_p_value", "ab_mean"])
#: Lines that one core reads between two commits of a build.
STEP_LINES_PER_CORE = 2_000_000
HISTOGRAMS = ["ab_hist_alt_bin_freq", "age_hist_het_bin_freq", "age_hist_hom_bin_freq"]


def popv4_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keyed popv4 allele rows with statistics, before deduplication, and the rejects."""
    lines = select_files(lines, r"^popv4_(exomes|genomes)_")
    rows, rejects = vcf_allele_rows(lines, POPV4_FIELDS, keep=["FILTER"])
    rows = rows.withColumn("cohort", F.regexp_extract("file", r"^popv4_([a-z]+)_", 1))
    # Statistics come from the histogram as read; all-zero histograms are then nulled.
    rows = rows.withColumns(masked_allele_balance(F.col("ab_hist_alt_bin_freq")))
    rows = rows.withColumns({h: null_empty_histogram(F.col(h)) for h in HISTOGRAMS})
    return key_records(rows, upper=False), rejects


def popv4_database(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    keyed, rejects = popv4_rows(lines)
    return unique_by_key(keyed, POPV4_COLUMNS, group=["cohort"]), rejects


def shard_steps(lines: DataFrame, lines_per_step: int) -> dict[str, list[str]]:
    """Shard files packed, in name order, into steps of about ``lines_per_step`` lines.

    A step's name is a digest of its files' names and contents, so it names the
    same rows on every run and never those of another input or packing.
    """
    counts = sorted((r["file"], r["n"], r["content"]) for r in lines.groupBy("file").agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("content")).collect())
    packed: list[list[tuple]] = []
    size = 0
    for shard in counts:
        if not packed or size + shard[1] > lines_per_step:
            packed.append([])
            size = 0
        packed[-1].append(shard)
        size += shard[1]
    return {hashlib.sha256(repr(step).encode()).hexdigest()[:16]: [s[0] for s in step] for step in packed}


def build_popv4_db(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   overwrite: bool = False, lines_per_step: int | None = None) -> DataFrame:
    """hg38 population-frequency databases (exomes, genomes) with allele-balance statistics.

    Shard files are processed in steps of about ``lines_per_step`` lines, by default
    ``STEP_LINES_PER_CORE`` for each core, so that a step keeps the whole cluster busy.
    Each step writes its keyed rows and rejects
    atomically under ``<out>/staging/step=<digest of its input>``; a run
    restarted in the same ``out_dir`` skips steps already committed, so no
    finished shard is redone or doubled, and rows and rejects of another input
    are never read.  The staged rows are then merged by key (first row in input order wins)
    into one database per cohort.  ``<out>/state`` tells a finished database from
    one whose write was stopped, which a restart replaces.
    """
    from lociform.session import new_output_dir
    from lociform.sinks import files as fs

    lines = select_files(load_table(spark, tables_dir, "freq_vcf"), r"^popv4_(exomes|genomes)_")
    out = out_dir or new_output_dir(spark, "popv4")
    state = f"{out}/state"
    stopped = fs.exists(state) and fs.read_text(state) == "writing"
    if fs.exists(f"{out}/database") and not overwrite and not stopped:
        from lociform.sinks.database import DatabaseExistsError
        raise DatabaseExistsError(f"database already exists: {out}/database")
    steps = shard_steps(lines, lines_per_step or STEP_LINES_PER_CORE * spark.sparkContext.defaultParallelism)
    for digest, shards in steps.items():
        step = f"step={digest}"
        if fs.exists(f"{out}/staging/{step}/_SUCCESS") and fs.exists(f"{out}/staging-rejects/{step}/_SUCCESS"):
            continue
        part = lines.filter(F.col("file").isin(shards)) if len(steps) > 1 else lines
        keyed, rejects = popv4_rows(part)
        staged = keep_first(keyed.select(*POPV4_COLUMNS, *ORDER), ["cohort", *KEY_COLUMNS], ORDER)
        rejects.write.mode("overwrite").parquet(f"{out}/staging-rejects/{step}")
        staged.write.mode("overwrite").option("compression", "zstd").parquet(f"{out}/staging/{step}")
    staged_all = spark.read.parquet(*[f"{out}/staging/step={digest}" for digest in steps])
    if len(steps) > 1:
        staged_all = keep_first(staged_all, ["cohort", *KEY_COLUMNS], ORDER)
    merged = staged_all.select(*POPV4_COLUMNS)
    info = {f"cohort={c}": DatabaseInfo(name=f"popv4_{c}", version="0.0.1", genome="hg38",
                                        description=f"Population allele frequencies, {c}")
            for c in ("exomes", "genomes")}
    fs.write_text(state, "writing")
    roots = write_database(merged, f"{out}/database", info, group=["cohort"],
                           overwrite=overwrite or stopped)
    spark.read.parquet(*[f"{out}/staging-rejects/step={digest}" for digest in steps]).write.mode(
        "overwrite").parquet(f"{out}/rejects")
    fs.write_text(state, "finished")
    result = BuildResult(f"{out}/database", roots, f"{out}/rejects", merged.schema)
    return read_back(spark, result, POPV4_COLUMNS, group=["cohort"])


POPV2_FREQS = ["AF", "AF_male", "AF_female", "AF_raw", "AF_afr", "AF_amr", "AF_asj", "AF_eas",
               "AF_fin", "AF_nfe", "AF_oth", "AF_popmax"]
POPV2_FIELDS = ([InfoField("AF", "A", "double"), InfoField("AC", "A", "int"),
                 InfoField("AN", "1", "int")]
                + [InfoField(k, "A", "double") for k in POPV2_FREQS[1:]])
POPV2_COLUMNS = ["cohort", *KEY_COLUMNS, "FILTER", "AF", "AC", "AN", *POPV2_FREQS[1:]]


# Reference SQL (DuckDB) for the hg19 population-frequency databases.
POPV2_DB_SQL = KEYED_DATABASE_SQL.format(records="""
WITH raw AS (SELECT file, line_no, string_split(line, chr(9)) AS f FROM freq_vcf
             WHERE regexp_matches(file, '^popv2_(exomes|genomes)_') AND NOT starts_with(line, '#')),
rec AS (SELECT file, line_no, regexp_extract(file, '^popv2_([a-z]+)_', 1) AS cohort,
               f[1] AS chr, TRY_CAST(f[2] AS BIGINT) AS pos, f[4] AS ref,
               string_split(CASE WHEN f[5] = '.' THEN '' ELSE f[5] END, ',') AS alts,
               nullif(nullif(f[7], ''), '.') AS filter_value, nullif(nullif(f[8], ''), '.') AS info
        FROM raw
        WHERE len(f) >= 8 AND f[1] NOT IN ('', '.') AND TRY_CAST(f[2] AS BIGINT) >= 0),
records AS (SELECT file, line_no, i AS allele_index, cohort, chr, pos, ref, alts[i] AS alt,
                   filter_value AS "FILTER",
                   TRY_CAST(nullif(string_split(nullif(nullif(regexp_extract(info, '(?:^|;)AF=([^;]*)', 1), ''), '.'), ',')[i], '.') AS DOUBLE) AS AF,
                   TRY_CAST(nullif(string_split(nullif(nullif(regexp_extract(info, '(?:^|;)AC=([^;]*)', 1), ''), '.'), ',')[i], '.') AS INTEGER) AS AC,
                   TRY_CAST(nullif(nullif(regexp_extract(info, '(?:^|;)AN=([^;]*)', 1), ''), '.') AS INTEGER) AS AN,
                   TRY_CAST(nullif(string_split(nullif(nullif(regexp_extract(info, '(?:^|;)AF_male=([^;]*)', 1), ''), '.'), ',')[i], '.') AS DOUBLE) AS AF_male,
                   TRY_CAST(nullif(string_split(nullif(nullif(regexp_extract(info, '(?:^|;)AF_female=([^;]*)', 1), ''), '.'), ',')[i], '.') AS DOUBLE) AS AF_female,
                   TRY_CAST(nullif(string_split(nullif(nullif(regexp_extract(info, '(?:^|;)AF_raw=([^;]*)', 1), ''), '.'), ',')[i], '.') AS DOUBLE) AS AF_raw,
                   TRY_CAST(nullif(string_split(nullif(nullif(regexp_extract(info, '(?:^|;)AF_afr=([^;]*)', 1), ''), '.'), ',')[i], '.') AS DOUBLE) AS AF_afr,
                   TRY_CAST(nullif(string_split(nullif(nullif(regexp_extract(info, '(?:^|;)AF_amr=([^;]*)', 1), ''), '.'), ',')[i], '.') AS DOUBLE) AS AF_amr,
                   TRY_CAST(nullif(string_split(nullif(nullif(regexp_extract(info, '(?:^|;)AF_asj=([^;]*)', 1), ''), '.'), ',')[i], '.') AS DOUBLE) AS AF_asj,
                   TRY_CAST(nullif(string_split(nullif(nullif(regexp_extract(info, '(?:^|;)AF_eas=([^;]*)', 1), ''), '.'), ',')[i], '.') AS DOUBLE) AS AF_eas,
                   TRY_CAST(nullif(string_split(nullif(nullif(regexp_extract(info, '(?:^|;)AF_fin=([^;]*)', 1), ''), '.'), ',')[i], '.') AS DOUBLE) AS AF_fin,
                   TRY_CAST(nullif(string_split(nullif(nullif(regexp_extract(info, '(?:^|;)AF_nfe=([^;]*)', 1), ''), '.'), ',')[i], '.') AS DOUBLE) AS AF_nfe,
                   TRY_CAST(nullif(string_split(nullif(nullif(regexp_extract(info, '(?:^|;)AF_oth=([^;]*)', 1), ''), '.'), ',')[i], '.') AS DOUBLE) AS AF_oth,
                   TRY_CAST(nullif(string_split(nullif(nullif(regexp_extract(info, '(?:^|;)AF_popmax=([^;]*)', 1), ''), '.'), ',')[i], '.') AS DOUBLE) AS AF_popmax
            FROM rec, range(1, len(alts) + 1) t(i))""",
    order=INPUT_ORDER, group="cohort,",
    columns='cohort, _seq, _pos, _del, _ins, "FILTER", AF, AC, AN, AF_male, AF_female, AF_raw, '
            'AF_afr, AF_amr, AF_asj, AF_eas, AF_fin, AF_nfe, AF_oth, AF_popmax')


def popv2_database(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    lines = select_files(lines, r"^popv2_(exomes|genomes)_")
    rows, rejects = vcf_allele_rows(lines, POPV2_FIELDS, keep=["FILTER"])
    rows = rows.withColumn("cohort", F.regexp_extract("file", r"^popv2_([a-z]+)_", 1))
    keyed = key_records(rows, upper=False)
    return unique_by_key(keyed, POPV2_COLUMNS, group=["cohort"]), rejects


def build_popv2_db(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   overwrite: bool = False) -> DataFrame:
    """hg19 population-frequency databases (exomes, genomes): FILTER and fourteen fields."""
    lines = load_table(spark, tables_dir, "freq_vcf")
    db, rejects = popv2_database(lines)
    info = {f"cohort={c}": DatabaseInfo(name=f"popv2_{c}", version="0.0.1", genome="hg19")
            for c in ("exomes", "genomes")}
    result = run_build(spark, db, rejects, info, out_dir, "popv2", group=["cohort"],
                       overwrite=overwrite)
    return read_back(spark, result, POPV2_COLUMNS, group=["cohort"])


COHORTF8_FIELDS = [InfoField("AF", "A", "double"), InfoField("AC", "A", "int"),
                   InfoField("AN", "1", "int"), InfoField("Hom", "A", "int")]
COHORTF8_COLUMNS = [*KEY_COLUMNS, "FILTER", "AF", "AC", "AN", "Hom"]


def cohortf8_database(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    lines = select_files(lines, r"^cohortf8_")
    rows, rejects = vcf_allele_rows(lines, COHORTF8_FIELDS, keep=["FILTER"])
    keyed = key_records(rows, upper=False)
    return unique_by_key(keyed, COHORTF8_COLUMNS), rejects


# Reference SQL (DuckDB) for the cohort frequency database.
COHORTF8_DB_SQL = KEYED_DATABASE_SQL.format(records="""
WITH raw AS (SELECT file, line_no, string_split(line, chr(9)) AS f FROM freq_vcf
             WHERE starts_with(file, 'cohortf8_') AND NOT starts_with(line, '#')),
rec AS (SELECT file, line_no, f[1] AS chr, TRY_CAST(f[2] AS BIGINT) AS pos, f[4] AS ref,
               string_split(CASE WHEN f[5] = '.' THEN '' ELSE f[5] END, ',') AS alts,
               nullif(nullif(f[7], ''), '.') AS filter_value, nullif(nullif(f[8], ''), '.') AS info
        FROM raw
        WHERE len(f) >= 8 AND f[1] NOT IN ('', '.') AND TRY_CAST(f[2] AS BIGINT) >= 0),
records AS (SELECT file, line_no, i AS allele_index, chr, pos, ref, alts[i] AS alt,
                   filter_value AS "FILTER",
                   TRY_CAST(nullif(string_split(nullif(nullif(regexp_extract(info, '(?:^|;)AF=([^;]*)', 1), ''), '.'), ',')[i], '.') AS DOUBLE) AS AF,
                   TRY_CAST(nullif(string_split(nullif(nullif(regexp_extract(info, '(?:^|;)AC=([^;]*)', 1), ''), '.'), ',')[i], '.') AS INTEGER) AS AC,
                   TRY_CAST(nullif(nullif(regexp_extract(info, '(?:^|;)AN=([^;]*)', 1), ''), '.') AS INTEGER) AS AN,
                   TRY_CAST(nullif(string_split(nullif(nullif(regexp_extract(info, '(?:^|;)Hom=([^;]*)', 1), ''), '.'), ',')[i], '.') AS INTEGER) AS Hom
            FROM rec, range(1, len(alts) + 1) t(i))""",
    order=INPUT_ORDER, group="", columns='_seq, _pos, _del, _ins, "FILTER", AF, AC, AN, Hom')


def build_cohortf8_db(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      overwrite: bool = False) -> DataFrame:
    """hg38 cohort allele frequencies: FILTER, AF, AC, AN and homozygote counts."""
    lines = load_table(spark, tables_dir, "freq_vcf")
    db, rejects = cohortf8_database(lines)
    info = DatabaseInfo(name="cohortf8", version="0.0.1", genome="hg38")
    result = run_build(spark, db, rejects, info, out_dir, "cohortf8", overwrite=overwrite)
    return read_back(spark, result, COHORTF8_COLUMNS)


# ---------------------------------------------------------------- any VCF

def header_types(lines: DataFrame, keys: Sequence[str]) -> dict[str, tuple[str, str]]:
    """``{info_id: (Number, Type)}`` of ``keys`` from the files' ``##INFO`` lines (first definition wins)."""
    defs = (info_definitions(lines).filter(F.col("info_id").isin(list(keys))).groupBy("info_id")
            .agg(F.min_by(F.struct("number", "type"), F.struct("file", "line_no")).alias("d"))
            .select("info_id", "d.number", "d.type").collect())
    return {r["info_id"]: (r["number"], r["type"]) for r in defs}


def header_numbers(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``file, _numbers``: the declared Number of each of ``keys``, by file."""
    firsts = keep_first(info_definitions(lines).filter(F.col("info_id").isin(list(keys)))
                        .select("file", "info_id", "number", "line_no"), ["file", "info_id"], ["line_no"])
    return firsts.groupBy("file").agg(F.map_from_entries(F.collect_list(
        F.struct("info_id", F.coalesce("number", F.lit("."))))).alias("_numbers"))


def header_descriptions(lines: DataFrame, keys: Sequence[str]) -> dict[str, str]:
    """The Description of each of ``keys`` in the first ``##INFO`` line that defines it."""
    found = (info_definitions(lines).filter(F.col("info_id").isin(list(keys))).groupBy("info_id")
             .agg(F.min_by("description", F.struct("file", "line_no")).alias("text")).collect())
    return {r["info_id"]: r["text"] for r in found}


def import_vcf(lines: DataFrame, fields: Sequence[str], keep: Sequence[str] = ("ID",),
               upper: bool = True) -> tuple[DataFrame, DataFrame]:
    """Any VCF to keyed rows: ``fields`` are ``KEY[:TYPE]``; types default to the header's.

    ``keep`` names columns besides INFO (``ID``, ``FILTER``).
    Per-allele lists are cut by each file's own header. A column has one type, the first declared.
    """
    names = [spec.partition(":")[0] for spec in fields]
    declared = header_types(lines, names)
    infos, types = [], {}
    for spec in fields:
        key, _, typ = spec.partition(":")
        number, vcf_type = declared.get(key, (".", "String"))
        spark_type = _spec_type(typ) if typ else VCF_TYPES.get(vcf_type, "string")
        if number not in ("A", "R", "0", "1") and not typ:
            spark_type = "string"  # lists stay verbatim text
        flag = spark_type == "boolean"
        infos.append(InfoField(key, "0" if flag else ".", "boolean" if flag else "string"))
        types[key] = spark_type
    rows, rejects = vcf_allele_rows(lines, infos, keep=keep)
    numbers = stored(header_numbers(lines, names), "header-numbers")  # small, so the rows stay where they are
    rows = rows.join(maybe_broadcast(numbers), "file", "left")
    for key, spark_type in types.items():
        if spark_type != "boolean":
            number = F.try_element_at("_numbers", F.lit(key))
            value = (F.when(number == "A", allele_slice(F.col(key), F.col("allele_index"), "A"))
                     .when(number == "R", allele_slice(F.col(key), F.col("allele_index"), "R"))
                     .otherwise(F.col(key)))
            rows = rows.withColumn(key, cast_value(value, spark_type))
    rows = rows.drop("_numbers")
    keyed = key_records(rows, upper=upper)
    return unique_by_key(keyed, [*KEY_COLUMNS, *keep, *[f.column for f in infos]]), rejects


def _spec_type(name: str) -> str:
    return SPEC_TYPES[name.upper()]


def import_vcf_db(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  table: str = "clinical_vcf", file_regex: str = ".*",
                  fields: Sequence[str] = ("CLNSIG", "CLNREVSTAT"), keep: Sequence[str] = ("ID",),
                  genome: str = "hg38", name: str = "imported_vcf",
                  overwrite: bool = False) -> DataFrame:
    """Turn any VCF into a keyed database keeping chosen INFO fields (and columns such as the ID)."""
    lines = select_files(load_table(spark, tables_dir, table), file_regex)
    return _import_lines(spark, lines, out_dir, fields, keep, genome, name, overwrite)


def import_vcf_files(spark: SparkSession, path: str, out_dir: str | None = None,
                     fields: Sequence[str] = (), keep: Sequence[str] = ("ID",), genome: str = "hg38",
                     name: str = "imported_vcf", overwrite: bool = False) -> DataFrame:
    """Turn the VCF files at ``path`` (a file, a folder or a pattern) into a keyed database.

    Files may be plain text, ``.vcf.gz``, ``.vcf.bgz`` or ``.vcf.bz2``, and each is read by its own header.
    Their lines are stored once in the work folder, because the import reads headers and records separately.
    """
    lines = stored(read_text_lines(spark, path), "vcf-lines")
    return _import_lines(spark, lines, out_dir, fields, keep, genome, name, overwrite)


def _import_lines(spark: SparkSession, lines: DataFrame, out_dir: str | None, fields: Sequence[str],
                  keep: Sequence[str], genome: str, name: str, overwrite: bool) -> DataFrame:
    db, rejects = import_vcf(lines, fields, keep)
    info = DatabaseInfo(name=name, version="0.0.1", genome=genome)
    result = run_build(spark, db, rejects, info, out_dir, name, overwrite=overwrite)
    return read_back(spark, result, db.columns)
