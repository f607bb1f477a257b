"""Jobs for curated tables: cardio scores (with liftover), splice mutations (HGVS), genes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lociform.functions.contig import normalize_contig
from lociform.functions.keys import KEY_COLUMNS
from lociform.functions.text import classify_pathogenicity
from lociform.operators.hgvs import resolve_hgvs
from lociform.operators.joins import lookup_join
from lociform.operators.liftover import lift
from lociform.plans.common import (key_records, locus_reject, read_back, run_build, split_valid,
                                   unique_by_key)
from lociform.session import load_table
from lociform.sinks.database import DatabaseInfo
from lociform.sources.delimited import field, with_header
from lociform.sources.lines import select_files
from lociform.sources.vcf import info_value, vcf_records

CARDIO_FILES = r"^cardio_(cardiomyopathy|arrhythmia)_grch37_"
CARDIO_COLUMNS = ["dataset", "genome", *KEY_COLUMNS, "pathogenicity"]


def cardio_rows(lines: DataFrame) -> DataFrame:
    """Data lines of the cardio files with dataset, raw coordinates and pathogenicity."""
    body, _ = with_header(select_files(lines, CARDIO_FILES), "\t", strip_cr=True)
    return body.select(
        "file", "line_no", "line",
        F.regexp_extract("file", r"^cardio_([a-z]+)_", 1).alias("dataset"),
        F.when(field("chrom") != "", field("chrom")).alias("chr"),
        field("pos").try_cast("bigint").alias("pos"),
        F.upper(field("ref")).alias("ref"), F.upper(field("alt")).alias("alt"),
        field("pathogenicity").alias("_path_text"),
        field("pathogenicity").try_cast("double").alias("pathogenicity"),
        F.lit(1).alias("allele_index"),
        F.when(F.size("_fields") < F.size("_names"), F.lit("too few fields")).alias("_bad"))


def cardio_database(lines: DataFrame, blocks: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(database rows, rejects, rows that did not lift)`` for both assemblies."""
    rows = cardio_rows(lines)
    kept, rejects = split_valid(rows, F.coalesce(F.col("_bad"),
                                                 locus_reject(F.col("chr"), F.col("pos"))))
    kept = kept.drop("_bad", "_path_text")
    hg19 = kept.withColumn("genome", F.lit("hg19"))
    lifted = lift(kept, blocks, normalize_contig(F.col("chr")), F.col("pos"), F.col("ref"),
                  F.col("alt"))
    unlifted = lifted.filter(F.col("lift_status") != "lifted").select(
        "file", "line_no", "line", "dataset", "chr", "pos", "ref", "alt", "lift_status")
    hg38 = (lifted.filter(F.col("lift_status") == "lifted")
            .select("file", "line_no", "allele_index", "dataset", F.lit("hg38").alias("genome"),
                    F.col("lifted_chr").alias("chr"), F.col("lifted_pos").cast("bigint").alias("pos"),
                    F.col("lifted_ref").alias("ref"), F.col("lifted_alt").alias("alt"),
                    "pathogenicity"))
    both = hg19.select(*hg38.columns).unionByName(hg38)
    keyed = key_records(both, upper=False)
    return unique_by_key(keyed, CARDIO_COLUMNS, group=["dataset", "genome"]), rejects, unlifted


def build_cardio_db(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    overwrite: bool = False) -> DataFrame:
    """Cardiomyopathy and arrhythmia scores in hg19 and, lifted through the chain, hg38."""
    db, rejects, unlifted = cardio_database(load_table(spark, tables_dir, "curated_lines"),
                                            load_table(spark, tables_dir, "chain_blocks"))
    info = {f"dataset={d}/genome={g}": DatabaseInfo(name=f"cardio_{d}", genome=g)
            for d in ("cardiomyopathy", "arrhythmia") for g in ("hg19", "hg38")}
    result = run_build(spark, db, rejects, info, out_dir, "cardio", group=["dataset", "genome"],
                       overwrite=overwrite)
    unlifted.write.mode("overwrite").parquet(result.path.rsplit("/", 1)[0] + "/unlifted")
    return read_back(spark, result, CARDIO_COLUMNS, group=["dataset", "genome"])


# Reference SQL (DuckDB) for the cardio pathogenicity labels.
CARDIO_LABELS_SQL = r"""
WITH l AS (SELECT file, line_no, regexp_replace(line, '\r$', '') AS line FROM curated_lines
           WHERE regexp_matches(file, '^cardio_(cardiomyopathy|arrhythmia)_grch37_')),
h AS (SELECT file, arg_min(line, line_no) AS hdr, min(line_no) AS hno FROM l GROUP BY file),
d AS (SELECT l.file, l.line_no, string_split(l.line, chr(9)) AS f, string_split(h.hdr, chr(9)) AS n
      FROM l JOIN h USING (file) WHERE l.line_no > h.hno),
v AS (SELECT file, line_no, regexp_extract(file, '^cardio_([a-z]+)_', 1) AS dataset,
             CASE WHEN list_position(n, 'pathogenicity') > 0
                  THEN nullif(f[list_position(n, 'pathogenicity')], '') END AS t FROM d)
SELECT file, line_no, dataset, TRY_CAST(t AS DOUBLE) AS pathogenicity,
       CASE WHEN TRY_CAST(trim(t) AS DECIMAL(38, 18)) IS NULL THEN NULL
            WHEN TRY_CAST(trim(t) AS DECIMAL(38, 18)) >= 0.9 THEN 'Disease-causing'
            WHEN TRY_CAST(trim(t) AS DECIMAL(38, 18)) <= 0.1 THEN 'Benign'
            ELSE 'VUS' END AS label
FROM v
"""


def classify_cardio_pathogenicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label every cardio score line Disease-causing, Benign or VUS by the written decimal."""
    rows = cardio_rows(load_table(spark, tables_dir, "curated_lines"))
    return rows.select("file", "line_no", "dataset", "pathogenicity",
                       classify_pathogenicity(F.col("_path_text")).alias("label"))


SPLICE_FILES = r"^splice_mutations_"
SPLICE_COLUMNS = [*KEY_COLUMNS, "effect", "gene", "entrezid"]


def splice_mutation_rows(lines: DataFrame) -> DataFrame:
    body, _ = with_header(select_files(lines, SPLICE_FILES), ",", quoted=True, strip_cr=True)
    return body.select("file", "line_no", "line", field("Mutation").alias("mutation"),
                       field("Splicing effect").alias("effect"),
                       field("Gene Symbol").alias("gene"),
                       field("Entrez Gene ID").alias("_entrez_text"),
                       field("Entrez Gene ID").try_cast("int").alias("entrezid"))


def splice_mutations_database(lines: DataFrame, exons: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = splice_mutation_rows(lines).drop("_entrez_text")
    resolved = resolve_hgvs(rows, F.col("mutation"), exons).withColumn("allele_index", F.lit(1))
    kept, rejects = split_valid(resolved, F.coalesce(F.col("hgvs_reject"),
                                                     locus_reject(F.col("chr"), F.col("pos"))))
    keyed = key_records(kept.drop("hgvs_reject", "mutation"), upper=True)
    return unique_by_key(keyed, SPLICE_COLUMNS), rejects


def build_splice_mutations_db(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              overwrite: bool = False) -> DataFrame:
    """hg38 splice mutations, HGVS names resolved through the exon table."""
    db, rejects = splice_mutations_database(load_table(spark, tables_dir, "curated_lines"),
                                            load_table(spark, tables_dir, "exons"))
    result = run_build(spark, db, rejects, DatabaseInfo("splice_mutations", genome="hg38"),
                       out_dir, "splice_mutations", overwrite=overwrite)
    return read_back(spark, result, SPLICE_COLUMNS)


def clinical_gene_table(clinical_lines: DataFrame) -> DataFrame:
    """``_gene_id, clinical_symbols, n_records`` from the clinical records' GENEINFO.

    GENEINFO is ``SYMBOL:ID|SYMBOL:ID``.  Symbols are gathered per id (sorted,
    distinct); ``n_records`` counts record lines naming the id, once per line.
    Both aggregations combine map-side, so a gene named by many records is
    not gathered in one task.
    """
    rec = vcf_records(clinical_lines).select(
        "file", "line_no", F.split(info_value(F.col("INFO"), "GENEINFO"), r"\|").alias("_pairs"))
    pairs = rec.select("file", "line_no", F.explode("_pairs").alias("_p")).select(
        "file", "line_no",
        F.split_part(F.col("_p"), F.lit(":"), F.lit(1)).alias("symbol"),
        F.split_part(F.col("_p"), F.lit(":"), F.lit(2)).try_cast("int").alias("_gene_id"))
    pairs = pairs.filter(F.col("_gene_id").isNotNull())
    symbols = pairs.groupBy("_gene_id").agg(
        F.array_sort(F.collect_set("symbol")).alias("clinical_symbols"))
    per_line = pairs.select("file", "line_no", "_gene_id").distinct()
    counts = per_line.groupBy("_gene_id").agg(F.count(F.lit(1)).alias("n_records"))
    return symbols.join(counts, "_gene_id")


def annotate_by_gene(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Splice-mutation rows with the clinical gene symbols and record counts of their gene id."""
    rows = splice_mutation_rows(load_table(spark, tables_dir, "curated_lines"))
    genes = clinical_gene_table(load_table(spark, tables_dir, "clinical_vcf"))
    out = lookup_join(rows.withColumn("_gene_id", F.col("entrezid")), genes, ["_gene_id"])
    return out.select("file", "line_no", "entrezid", "clinical_symbols", "n_records")


LIFTOVER_COLUMNS = ["file", "line_no", "allele_index", "chr", "pos", "ref", "alt", "status",
                    "lifted_chr", "lifted_pos", "lifted_ref", "lifted_alt"]


# Reference SQL (DuckDB) for lifting hg19 frequency records.
LIFTOVER_HG19_RECORDS_SQL = """
WITH raw AS (SELECT file, line_no, string_split(line, chr(9)) AS f FROM freq_vcf
             WHERE starts_with(file, 'popv2_') AND NOT starts_with(line, '#')),
rec AS (SELECT file, line_no, f[1] AS chr, TRY_CAST(f[2] AS INTEGER) AS pos, f[4] AS ref,
               CASE WHEN f[5] IS NULL THEN [NULL]
                    ELSE string_split(CASE WHEN f[5] = '.' THEN '' ELSE f[5] END, ',') END AS alts
        FROM raw),
al AS (SELECT file, line_no, CAST(i AS INTEGER) AS allele_index, chr, pos, ref, alts[i] AS alt,
              CASE WHEN regexp_replace(chr, '^chr', '') = 'MT' THEN 'M'
                   ELSE regexp_replace(chr, '^chr', '') END AS contig,
              pos - 1 AS a, length(coalesce(ref, '')) AS r
       FROM rec, range(1, len(alts) + 1) t(i)),
j AS (SELECT al.*, b.src_end, b.src_start, b.dst_seq, b.dst_start, b.strand
      FROM al LEFT JOIN chain_blocks b
        ON b.src_seq = 'chr' || al.contig AND b.src_start <= al.a AND al.a < b.src_end)
SELECT file, line_no, allele_index, chr, pos, ref, alt,
       CASE WHEN src_end IS NULL THEN 'unmapped' WHEN a + r > src_end THEN 'spanning'
            ELSE 'lifted' END AS status,
       CASE WHEN src_end IS NOT NULL AND a + r <= src_end THEN dst_seq END AS lifted_chr,
       CASE WHEN src_end IS NOT NULL AND a + r <= src_end THEN CAST(
            CASE WHEN strand = '-' THEN dst_start + (src_end - a - r)
                 ELSE dst_start + (a - src_start) END + 1 AS INTEGER) END AS lifted_pos,
       CASE WHEN src_end IS NOT NULL AND a + r <= src_end THEN
            CASE WHEN strand = '-' THEN reverse(translate(ref, 'ACGTNacgtn', 'TGCANtgcan'))
                 ELSE ref END END AS lifted_ref,
       CASE WHEN src_end IS NOT NULL AND a + r <= src_end THEN
            CASE WHEN strand = '-' THEN reverse(translate(alt, 'ACGTNacgtn', 'TGCANtgcan'))
                 ELSE alt END END AS lifted_alt
FROM j
"""


def liftover_hg19_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """hg19 frequency records lifted to hg38 through the chain blocks, with a status per allele."""
    from lociform.sources.vcf import split_alleles
    lines = select_files(load_table(spark, tables_dir, "freq_vcf"), r"^popv2_")
    rows = split_alleles(vcf_records(lines)).select(
        "file", "line_no", "allele_index", F.col("CHROM").alias("chr"),
        F.col("POS").try_cast("int").alias("pos"), F.col("REF").alias("ref"), F.col("ALT").alias("alt"))
    out = lift(rows, load_table(spark, tables_dir, "chain_blocks"),
               normalize_contig(F.col("chr")), F.col("pos"), F.col("ref"), F.col("alt"))
    return out.withColumnRenamed("lift_status", "status").select(*LIFTOVER_COLUMNS)
