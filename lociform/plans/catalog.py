"""Jobs over files rather than records: header catalogue, restaging, manifests, export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lociform.functions.keys import KEY_COLUMNS
from lociform.operators.dedup import keep_first
from lociform.session import load_table, new_output_dir
from lociform.sinks.database import open_database, read_manifest, verify_manifest
from lociform.sinks.export import export_tsv
from lociform.sinks.text_files import write_text_files
from lociform.sources.lines import read_text_lines
from lociform.sources.vcf import file_dates, info_definitions

VCF_TABLES = ["freq_vcf", "clinical_vcf", "somatic_vcf", "snp_vcf", "sample_vcf"]


def header_catalog(lines: DataFrame) -> DataFrame:
    """Per file and INFO id: Number, Type, Description, the file date and the contig count."""
    meta = lines.filter(F.col("line").startswith("##"))
    defs = keep_first(info_definitions(meta).filter(F.col("info_id").isNotNull()),
                      ["file", "info_id"], ["line_no"])
    contigs = (meta.filter(F.col("line").startswith("##contig="))
               .groupBy("file").agg(F.count(F.lit(1)).cast("int").alias("n_contigs")))
    return (defs.join(file_dates(meta), "file", "left").join(contigs, "file", "left")
            .select("file", "info_id", "number", "type", "description", "file_date",
                    F.coalesce("n_contigs", F.lit(0)).alias("n_contigs")))


# Reference SQL (DuckDB) for the VCF header catalogue.
VCF_HEADER_CATALOG_SQL = r"""
WITH l AS (SELECT file, line_no, line FROM freq_vcf WHERE starts_with(line, '##')
           UNION ALL SELECT file, line_no, line FROM clinical_vcf WHERE starts_with(line, '##')
           UNION ALL SELECT file, line_no, line FROM somatic_vcf WHERE starts_with(line, '##')
           UNION ALL SELECT file, line_no, line FROM snp_vcf WHERE starts_with(line, '##')
           UNION ALL SELECT file, line_no, line FROM sample_vcf WHERE starts_with(line, '##')),
b AS (SELECT file, line_no, regexp_extract(line, '^##INFO=<(.*)>\s*$', 1) AS body FROM l
      WHERE starts_with(line, '##INFO=<')),
d AS (SELECT file, line_no,
             nullif(regexp_extract(body, '(?:^|,)ID=([^,"]*)', 1), '') AS info_id,
             nullif(regexp_extract(body, '(?:^|,)Number=([^,"]*)', 1), '') AS number,
             nullif(regexp_extract(body, '(?:^|,)Type=([^,"]*)', 1), '') AS type,
             CASE WHEN regexp_matches(body, 'Description="')
                  THEN regexp_extract(body, 'Description="((?:[^"\\]|\\.)*)"', 1) END AS description
      FROM b),
firsts AS (SELECT *, row_number() OVER (PARTITION BY file, info_id ORDER BY line_no) AS rn
           FROM d WHERE info_id IS NOT NULL),
dates AS (SELECT file, replace(replace(arg_min(line, line_no), '##fileDate=', ''), '-', '') AS file_date
          FROM l WHERE starts_with(line, '##fileDate=') GROUP BY file),
contigs AS (SELECT file, CAST(count(*) AS INTEGER) AS n_contigs FROM l
            WHERE starts_with(line, '##contig=') GROUP BY file)
SELECT f.file, f.info_id, f.number, f.type, f.description, dates.file_date,
       coalesce(contigs.n_contigs, 0) AS n_contigs
FROM firsts f LEFT JOIN dates USING (file) LEFT JOIN contigs USING (file)
WHERE f.rn = 1
"""


def vcf_header_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """INFO definitions, release date and contig count of every VCF file."""
    lines = None
    for t in VCF_TABLES:
        part = load_table(spark, tables_dir, t).select("file", "line_no", "line")
        lines = part if lines is None else lines.unionByName(part)
    return header_catalog(lines)


def restage_score_files(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Rewrite every score file as one bzip2 file and report what re-reading the files gives."""
    lines = load_table(spark, tables_dir, "score_lines")
    path = f"{out_dir or new_output_dir(spark, 'restaged')}/text"
    write_text_files(lines, path, "bzip2")
    back = read_text_lines(spark, path).withColumn("file", F.regexp_replace("file", r"\.bz2$", ""))
    return (back.groupBy("file").agg(F.count(F.lit(1)).alias("n_lines"),
                                     F.sum(F.length("line")).cast("long").alias("n_chars")))


def database_manifest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Data files of the clinical database with size, rows and xxh32, checked against its manifest."""
    from lociform.plans.vcf_sources import build_clinical_db
    base = out_dir or new_output_dir(spark, "manifest_check")
    build_clinical_db(spark, tables_dir, base)
    return verify_manifest(spark, f"{base}/database", update=True).checkpoint(eager=True)


def describe_database_columns(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the clinical database and list its columns as the manifest describes them."""
    from lociform.plans.vcf_sources import build_clinical_db
    base = out_dir or new_output_dir(spark, "described")
    build_clinical_db(spark, tables_dir, base)
    columns = read_manifest(f"{base}/database")["columns"]
    return spark.createDataFrame([(c["name"], c["type"], c["is_key"], c["description"]) for c in columns],
                                 "name string, type string, is_key boolean, description string")


EXPORT_COLUMNS = [*KEY_COLUMNS, "homoplasmy", "heteroplasmy", "disease", "diseasestatus",
                  "pubmed_ids", "gbcnt", "gbfreq", "gbfreq_frac"]


def export_database_tsv(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        compression: str | None = None) -> DataFrame:
    """Export the mitochondrial disease database as TSV and return the file's rows as text."""
    from lociform.plans.text_sources import build_mito_disease_db
    base = out_dir or new_output_dir(spark, "export")
    db = build_mito_disease_db(spark, tables_dir, f"{base}/db")
    path = f"{base}/tsv"
    export_tsv(db, path, compression=compression)
    back = read_text_lines(spark, path).filter(F.col("line_no") > 1)
    fields = F.split(F.col("line"), "\t", -1)
    return back.select(*[F.get(fields, i).alias(c) for i, c in enumerate(db.columns)])


def open_database_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the genome-wide score databases and read the hg38 one back through its manifest."""
    from lociform.plans.text_sources import build_whole_genome_db
    base = out_dir or new_output_dir(spark, "open_database")
    build_whole_genome_db(spark, tables_dir, base)
    return open_database(spark, f"{base}/database/genome=hg38", genome="hg38")
