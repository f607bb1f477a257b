"""Gene-constraint databases keyed by gene id, and records annotated through their NCBI gene ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lociform.plans.common import split_valid
from lociform.plans.curated import splice_mutation_rows
from lociform.session import load_table, new_output_dir, stored
from lociform.sinks.database import DatabaseInfo, open_database, write_database
from lociform.sources.delimited import field, with_header
from lociform.sources.lines import select_files
from lociform.sources.vcf import info_value, vcf_records

#: The id column of each gene database.
GENE_KINDS = {"GENE_HGNC": "_hgnc_id", "GENE_ENSEMBL": "_ensembl_id"}


def known(name: str) -> Column:
    """A field of a gene file; ``NA`` and an empty field are null."""
    value = field(name)
    return F.when(~value.isin("NA", ""), value)


def constraint_rows(gene_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, rejects)``: ``gene_id, loeuf, pli`` of every canonical transcript."""
    body, _ = with_header(select_files(gene_lines, r"^gene_constraint_"), "\t")
    rows = body.select(
        "file", "line_no", "line", (F.size("_fields") < F.size("_names")).alias("_short"),
        field("canonical").alias("canonical"), known("gene_id").alias("gene_id"),
        known("oe_lof_upper").alias("_loeuf"), known("pLI").alias("_pli")).withColumns({
            "loeuf": F.col("_loeuf").try_cast("double"), "pli": F.col("_pli").try_cast("double")})
    no_number = ((F.col("_loeuf").isNotNull() & F.col("loeuf").isNull())
                 | (F.col("_pli").isNotNull() & F.col("pli").isNull()))
    kept, rejects = split_valid(rows, F.when(F.col("_short"), "too few fields")
                                .when(F.col("gene_id").isNull(), "no gene id")
                                .when(no_number, "a score is not a number"))
    return kept.filter(F.col("canonical") == "true").select("gene_id", "loeuf", "pli"), rejects


def approved_names(gene_lines: DataFrame) -> DataFrame:
    """``hgnc_id, ensembl_id, ncbi_id`` of the approved gene names."""
    body, _ = with_header(select_files(gene_lines, r"^gene_names_"), "\t")
    return body.filter(field("status") == "Approved").select(
        known("hgnc_id").alias("hgnc_id"), known("ensembl_gene_id").alias("ensembl_id"),
        known("entrez_id").try_cast("bigint").alias("ncbi_id"))


def gene_databases(gene_lines: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """The databases by kind, and the rejects. An id gets its lowest LOEUF and its highest pLI."""
    rows, rejects = constraint_rows(gene_lines)
    worst = [F.min("loeuf").alias("loeuf"), F.max("pli").alias("pli")]
    ensembl = rows.groupBy(F.col("gene_id").alias("_ensembl_id")).agg(*worst)
    names = approved_names(gene_lines).filter("hgnc_id IS NOT NULL").select(
        F.col("hgnc_id").alias("_hgnc_id"), F.col("ensembl_id").alias("_ensembl_id")).distinct()
    hgnc = names.join(ensembl, "_ensembl_id").groupBy("_hgnc_id").agg(*worst)
    return {"GENE_HGNC": hgnc, "GENE_ENSEMBL": ensembl}, rejects


# Reference SQL (DuckDB): lowest LOEUF and highest pLI per gene id of either kind.
GENE_DB_SQL = """
WITH f AS (SELECT file, string_split(line, chr(9)) AS f FROM gene_lines WHERE line_no > 1),
c AS (SELECT f[2] AS id, nullif(nullif(f[7], 'NA'), '') AS loeuf, nullif(nullif(f[8], 'NA'), '') AS pli
      FROM f WHERE starts_with(file, 'gene_constraint_') AND len(f) >= 9 AND f[4] = 'true'
                   AND f[2] NOT IN ('', 'NA')),
e AS (SELECT id, min(CAST(loeuf AS DOUBLE)) AS loeuf, max(CAST(pli AS DOUBLE)) AS pli FROM c
      WHERE (loeuf IS NULL OR TRY_CAST(loeuf AS DOUBLE) IS NOT NULL)
        AND (pli IS NULL OR TRY_CAST(pli AS DOUBLE) IS NOT NULL) GROUP BY 1)
SELECT 'GENE_ENSEMBL' AS kind, id AS gene_id, loeuf, pli FROM e
UNION ALL
SELECT 'GENE_HGNC', n.f[1], min(loeuf), max(pli) FROM f n JOIN e ON n.f[9] = e.id
WHERE starts_with(n.file, 'gene_names_') AND n.f[5] = 'Approved' AND n.f[1] NOT IN ('', 'NA') GROUP BY 2
"""


def build_gene_db(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  overwrite: bool = False) -> DataFrame:
    """Gene constraint by HGNC id and by Ensembl id: ``kind, gene_id, loeuf, pli`` of both databases."""
    databases, rejects = gene_databases(load_table(spark, tables_dir, "gene_lines"))
    out = out_dir or new_output_dir(spark, "genes")
    written = []
    for kind, key in GENE_KINDS.items():
        path = f"{out}/{kind.lower()}"
        write_database(databases[kind], path, DatabaseInfo(f"{kind.lower()}_constraint", kind=kind),
                       overwrite=overwrite)
        written.append(open_database(spark, path).select(
            F.lit(kind).alias("kind"), F.col(key).alias("gene_id"), "loeuf", "pli"))
    rejects.write.mode("overwrite").option("compression", "zstd").parquet(f"{out}/rejects")
    return written[0].unionByName(written[1])


def ncbi_ids(clinical_lines: DataFrame, curated_lines: DataFrame) -> DataFrame:
    """``file, line_no, ncbi_id``: each distinct NCBI gene id that a line names."""
    pairs = F.split(info_value(F.col("INFO"), "GENEINFO"), r"\|")
    clinical = vcf_records(clinical_lines).select("file", "line_no", F.explode(F.array_distinct(
        F.transform(pairs, lambda p: F.split_part(p, F.lit(":"), F.lit(-1)).try_cast("bigint")))
    ).alias("ncbi_id"))
    splice = splice_mutation_rows(curated_lines).select(
        "file", "line_no", F.col("_entrez_text").try_cast("bigint").alias("ncbi_id"))
    return clinical.unionByName(splice).filter("ncbi_id IS NOT NULL")


def annotate_by_gene_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clinical records and splice mutations with the constraint of their genes, by either kind of id.

    The gene ids behind an NCBI id, with their scores, are a small table. It is stored first, so that
    Spark knows its size and a gene with very many records need not be shuffled.
    """
    scores = build_gene_db(spark, tables_dir)
    names = approved_names(load_table(spark, tables_dir, "gene_lines"))
    ids = names.select("ncbi_id", F.explode(F.create_map(
        F.lit("GENE_HGNC"), "hgnc_id", F.lit("GENE_ENSEMBL"), "ensembl_id")).alias("kind", "gene_id"))
    genes = stored(ids.dropna().distinct().join(scores, ["kind", "gene_id"], "left"), "gene-ids")
    lines = ncbi_ids(load_table(spark, tables_dir, "clinical_vcf"),
                     load_table(spark, tables_dir, "curated_lines"))
    kinds = F.explode(F.array(*[F.lit(k) for k in GENE_KINDS]))
    return lines.withColumn("kind", kinds).join(genes, ["ncbi_id", "kind"], "left").select(
        "file", "line_no", "ncbi_id", "kind", "gene_id", "loeuf", "pli")


# Reference SQL (DuckDB): NCBI ids of clinical and splice lines, their gene ids and constraint.
GENE_ID_ANNOTATION_SQL = rf"""
WITH db AS ({GENE_DB_SQL}),
l AS (SELECT file, line_no, unnest(list_distinct(list_transform(string_split(regexp_extract(
             string_split(line, chr(9))[8], '(?:^|;)GENEINFO=([^;]*)', 1), '|'),
             lambda p: TRY_CAST(split_part(p, ':', -1) AS BIGINT)))) AS ncbi_id
      FROM clinical_vcf WHERE NOT starts_with(line, '#')
      UNION ALL
      SELECT file, line_no, TRY_CAST(regexp_extract(line,
             '^(?:(?:"(?:[^"]|"")*"|[^,]*),){{3}}"?([^",]*)', 1) AS BIGINT)
      FROM curated_lines WHERE starts_with(file, 'splice_mutations_') AND line_no > 1),
g AS (SELECT string_split(line, chr(9)) AS f FROM gene_lines WHERE starts_with(file, 'gene_names_')),
ids AS (SELECT DISTINCT TRY_CAST(f[8] AS BIGINT) AS ncbi_id, 'GENE_HGNC' AS kind, f[1] AS gene_id
        FROM g WHERE f[5] = 'Approved' AND f[1] NOT IN ('', 'NA')
        UNION SELECT DISTINCT TRY_CAST(f[8] AS BIGINT), 'GENE_ENSEMBL', f[9]
        FROM g WHERE f[5] = 'Approved' AND f[9] NOT IN ('', 'NA'))
SELECT file, line_no, l.ncbi_id, k.kind, ids.gene_id, loeuf, pli
FROM l CROSS JOIN (VALUES ('GENE_HGNC'), ('GENE_ENSEMBL')) k(kind)
LEFT JOIN ids ON ids.ncbi_id = l.ncbi_id AND ids.kind = k.kind
LEFT JOIN db ON db.kind = ids.kind AND db.gene_id = ids.gene_id
WHERE l.ncbi_id IS NOT NULL
"""
