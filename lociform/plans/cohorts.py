"""Jobs on the genotypes of multi-sample VCF files: carriers and a cohort's own frequencies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lociform.functions.keys import KEY_COLUMNS, add_variant_key
from lociform.plans.common import read_back, run_build, split_valid
from lociform.plans.samples import ALLELE_ID
from lociform.session import load_table
from lociform.sinks.database import DatabaseInfo
from lociform.sources.vcf import genotypes, info_value, sample_names, split_alleles, vcf_records

PATHOGENIC = ["Pathogenic", "Likely_pathogenic", "Pathogenic/Likely_pathogenic"]
CARRIER_COLUMNS = [*ALLELE_ID, "sample", *KEY_COLUMNS, "copies", "FILTER"]


def keyed_alleles(records: DataFrame) -> DataFrame:
    """One row per ALT allele of valid ``records`` with the key of its upper-case alleles."""
    rows = split_alleles(records.filter(F.col("reject").isNull()))
    return add_variant_key(rows, F.col("CHROM"), F.col("POS"), F.upper("REF"), F.upper("ALT"))


def allele_copies(genotype: Column, allele_index: Column) -> Column:
    """How many entries of a genotype such as ``0/1`` or ``1|1`` name the allele."""
    return F.size(F.filter(F.coalesce(F.split(genotype, "[/|]"), F.array().cast("array<string>")),
                           lambda x: x == allele_index.cast("string")))


def called_copies(genotype: Column) -> Column:
    """How many entries of a genotype are called, that is, not ``.``."""
    return F.size(F.filter(F.coalesce(F.split(genotype, "[/|]"), F.array().cast("array<string>")),
                           lambda x: ~x.isin(".", "")))


def pathogenic_carriers(sample_lines: DataFrame, clinical_lines: DataFrame) -> DataFrame:
    """Samples that carry an allele which a clinical record calls pathogenic.

    Alleles are matched before the sample columns are unfolded, so only matching lines grow by the
    number of their samples.
    """
    records = vcf_records(clinical_lines)
    pathogenic = keyed_alleles(records.filter(info_value(F.col("INFO"), "CLNSIG").isin(PATHOGENIC))
                               ).select(*KEY_COLUMNS).distinct()
    alleles = keyed_alleles(vcf_records(sample_lines)).select(
        *ALLELE_ID, *KEY_COLUMNS, "FILTER", genotypes(F.col("line")).alias("_genotypes"))
    matched = alleles.join(pathogenic, KEY_COLUMNS, "left_semi")
    carried = (matched.join(sample_names(sample_lines), "file", "left")
               .select("*", F.posexplode("_genotypes").alias("_column", "_genotype"))
               .withColumn("copies", allele_copies(F.col("_genotype"), F.col("allele_index")))
               .filter("copies > 0")
               .withColumn("sample", F.get("_samples", F.col("_column"))))
    return carried.select(*CARRIER_COLUMNS)


# Reference SQL (DuckDB) for the records of a VCF table, one row per ALT allele with its key and the
# record's fields ``f``.
KEYED_ALLELES_SQL = """
SELECT *, CASE WHEN regexp_replace(chr, '^chr', '') = 'MT' THEN 'M'
               ELSE regexp_replace(chr, '^chr', '') END AS _seq,
       pos - 1 + p AS _pos, length(ref) - p - s AS _del, substr(alt, p + 1, length(alt) - p - s) AS _ins
FROM (SELECT *, (SELECT coalesce(max(n), 0) FROM range(1, m - p + 1) t(n)
                 WHERE right(ref, n::INTEGER) = right(alt, n::INTEGER)) AS s
      FROM (SELECT *, least(length(ref), length(alt)) AS m,
                   (SELECT coalesce(max(n), 0) FROM range(1, least(length(ref), length(alt)) + 1) t(n)
                    WHERE left(ref, n::INTEGER) = left(alt, n::INTEGER)) AS p
            FROM (SELECT file, line_no, CAST(i AS INTEGER) AS allele_index, f, f[1] AS chr,
                         CAST(f[2] AS BIGINT) AS pos, replace(upper(f[4]), '.', '') AS ref,
                         replace(string_split(upper(f[5]), ',')[i], '.', '') AS alt
                  FROM (SELECT file, line_no, string_split(line, chr(9)) AS f FROM {table}
                        WHERE NOT starts_with(line, '#')) r, range(1, len(string_split(f[5], ',')) + 1) t(i)
                  WHERE len(f) >= 8 AND f[1] NOT IN ('', '.') AND TRY_CAST(f[2] AS BIGINT) >= 0)))
"""

# Reference SQL (DuckDB): carriers of alleles that the clinical file calls pathogenic.
PATHOGENIC_CARRIERS_SQL = f"""
WITH s AS ({KEYED_ALLELES_SQL.format(table='sample_vcf')}),
c AS (SELECT DISTINCT _seq, _pos, _del, _ins FROM ({KEYED_ALLELES_SQL.format(table='clinical_vcf')})
      WHERE regexp_extract(f[8], '(?:^|;)CLNSIG=([^;]*)', 1)
            IN ('Pathogenic', 'Likely_pathogenic', 'Pathogenic/Likely_pathogenic')),
h AS (SELECT file, string_split(line, chr(9)) AS names FROM sample_vcf WHERE starts_with(line, '#CHROM')),
g AS (SELECT s.*, h.names[k] AS sample,
             string_split_regex(string_split(f[k], ':')[list_position(string_split(f[9], ':'), 'GT')],
                                '[/|]') AS gt
      FROM s JOIN c USING (_seq, _pos, _del, _ins) JOIN h USING (file), range(10, len(f) + 1) t(k))
SELECT file, line_no, allele_index, sample, _seq, CAST(_pos AS INTEGER) AS _pos,
       CAST(_del AS INTEGER) AS _del, _ins,
       CAST(len(list_filter(gt, lambda x: x = CAST(allele_index AS VARCHAR))) AS INTEGER) AS copies,
       nullif(f[7], '.') AS "FILTER"
FROM g WHERE list_contains(gt, CAST(allele_index AS VARCHAR))
"""


def find_pathogenic_carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which samples carry an allele that the clinical file calls pathogenic, and in how many copies."""
    return pathogenic_carriers(load_table(spark, tables_dir, "sample_vcf"),
                               load_table(spark, tables_dir, "clinical_vcf"))


OWN_COHORT_COLUMNS = [*KEY_COLUMNS, "AF", "AC", "AN", "Het", "Hom"]


def cohort_frequencies(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(database, rejects)``: allele frequencies counted from the genotypes of all files.

    A sample is one sample column of one file. Where a file repeats a key, each sample counts once,
    with its highest numbers. Both sums combine before rows are shuffled.
    """
    kept, rejects = split_valid(vcf_records(lines), F.col("reject"))
    alleles = keyed_alleles(kept.withColumn("reject", F.lit(None).cast("string"))).select(
        "file", *KEY_COLUMNS, "allele_index",
        F.posexplode_outer(genotypes(F.col("line"))).alias("_column", "_genotype"))
    samples = alleles.groupBy("file", "_column", *KEY_COLUMNS).agg(
        F.max(allele_copies(F.col("_genotype"), F.col("allele_index"))).alias("_copies"),
        F.max(called_copies(F.col("_genotype"))).alias("_called"))
    counts = samples.groupBy(*KEY_COLUMNS).agg(
        F.sum("_copies").alias("AC"), F.sum("_called").alias("AN"),
        F.count_if(F.col("_copies") == 1).alias("Het"), F.count_if(F.col("_copies") >= 2).alias("Hom"))
    return counts.withColumn("AF", F.try_divide("AC", "AN")).select(*OWN_COHORT_COLUMNS), rejects


# Reference SQL (DuckDB): allele frequencies from the genotypes of the sample files.
OWN_COHORT_DB_SQL = f"""
WITH s AS ({KEYED_ALLELES_SQL.format(table='sample_vcf')}),
g AS (SELECT s.*, k, string_split_regex(string_split(f[k], ':')[list_position(string_split(f[9], ':'), 'GT')],
                                        '[/|]') AS gt
      FROM s, range(10, len(f) + 1) t(k)),
n AS (SELECT file, k, _seq, _pos, _del, _ins,
             max(len(list_filter(gt, lambda x: x = CAST(allele_index AS VARCHAR)))) AS copies,
             max(len(list_filter(gt, lambda x: x <> '.'))) AS called
      FROM g GROUP BY ALL)
SELECT _seq, CAST(_pos AS INTEGER) AS _pos, CAST(_del AS INTEGER) AS _del, _ins,
       CASE WHEN sum(called) > 0 THEN sum(copies) / sum(called) END AS AF, CAST(sum(copies) AS BIGINT) AS AC,
       CAST(sum(called) AS BIGINT) AS AN, count(*) FILTER (copies = 1) AS Het,
       count(*) FILTER (copies >= 2) AS Hom
FROM n GROUP BY _seq, _pos, _del, _ins
"""


def build_own_cohort_db(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        overwrite: bool = False) -> DataFrame:
    """A laboratory's own allele frequencies, counted from its multi-sample VCF files."""
    db, rejects = cohort_frequencies(load_table(spark, tables_dir, "sample_vcf"))
    info = DatabaseInfo("own_cohort", genome="hg38",
                        description="Allele frequencies counted from the laboratory's own samples")
    result = run_build(spark, db, rejects, info, out_dir, "own_cohort", overwrite=overwrite)
    return read_back(spark, result, OWN_COHORT_COLUMNS)
