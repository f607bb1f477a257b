"""Jobs over several sources of one kind: what a new release changed, and frequencies side by side."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lociform.functions.contig import normalize_contig
from lociform.functions.keys import KEY_COLUMNS
from lociform.operators.liftover import lift
from lociform.plans.cohorts import KEYED_ALLELES_SQL, keyed_alleles
from lociform.plans.common import INPUT_ORDER, KEYED_DATABASE_SQL, key_records, read_back, run_build
from lociform.plans.curated import LIFTOVER_HG19_RECORDS_SQL
from lociform.plans.vcf_sources import vcf_allele_rows
from lociform.session import load_table, new_output_dir
from lociform.sinks.database import DatabaseInfo
from lociform.sources.vcf import InfoField, info_value, vcf_records

DIFF_COLUMNS = [*KEY_COLUMNS, "change", "old_clnsig", "new_clnsig"]


def significance_sets(lines: DataFrame, name: str) -> DataFrame:
    """Per allele key, the sorted set ``name`` of all significances that the records of a release give."""
    rows = keyed_alleles(vcf_records(lines)).select(
        *KEY_COLUMNS, info_value(F.col("INFO"), "CLNSIG").alias("_sig"))
    return rows.groupBy(*KEY_COLUMNS).agg(F.array_sort(F.collect_set("_sig")).alias(name))


def diff_clinical_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variants that the newer clinical release added, removed or gave another significance."""
    old = significance_sets(load_table(spark, tables_dir, "clinical_prior_vcf"), "old_clnsig")
    new = significance_sets(load_table(spark, tables_dir, "clinical_vcf"), "new_clnsig")
    change = (F.when(F.col("old_clnsig").isNull(), "added").when(F.col("new_clnsig").isNull(), "removed")
              .when(F.col("old_clnsig") != F.col("new_clnsig"), "changed"))
    return (old.join(new, KEY_COLUMNS, "full_outer").withColumn("change", change)
            .filter("change IS NOT NULL").select(*DIFF_COLUMNS))


# Reference SQL (DuckDB): significance sets of both releases compared by key.
CLINICAL_DIFF_SQL = f"""
WITH o AS (SELECT _seq, _pos, _del, _ins, coalesce(list_sort(list(DISTINCT sig) FILTER (sig <> '')), []) AS sigs
           FROM (SELECT *, replace(regexp_extract(f[8], '(?:^|;)CLNSIG=([^;]*)', 1), '.', '') AS sig
                 FROM ({KEYED_ALLELES_SQL.format(table='clinical_prior_vcf')})) GROUP BY ALL),
n AS (SELECT _seq, _pos, _del, _ins, coalesce(list_sort(list(DISTINCT sig) FILTER (sig <> '')), []) AS sigs
      FROM (SELECT *, replace(regexp_extract(f[8], '(?:^|;)CLNSIG=([^;]*)', 1), '.', '') AS sig
            FROM ({KEYED_ALLELES_SQL.format(table='clinical_vcf')})) GROUP BY ALL)
SELECT _seq, CAST(_pos AS INTEGER) AS _pos, CAST(_del AS INTEGER) AS _del, _ins,
       CASE WHEN o.sigs IS NULL THEN 'added' WHEN n.sigs IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.sigs AS old_clnsig, n.sigs AS new_clnsig
FROM o FULL JOIN n USING (_seq, _pos, _del, _ins)
WHERE o.sigs IS DISTINCT FROM n.sigs
"""

FREQUENCY_SOURCES = ["popv4_exomes", "popv4_genomes", "popv2_exomes", "popv2_genomes", "cohortf8"]
JOINT_COLUMNS = [*KEY_COLUMNS, *[f"{s}_AF" for s in FREQUENCY_SOURCES], "max_AF", "n_sources"]


def joint_frequencies(lines: DataFrame, blocks: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(database, rejects, unlifted)``: the highest AF of every source per hg38 key.

    hg19 alleles enter where the chain blocks place them; ``unlifted`` lists those that have no place.
    """
    source = F.regexp_extract("file", f"^({'|'.join(FREQUENCY_SOURCES)})_", 1)
    rows, rejects = vcf_allele_rows(lines, [InfoField("AF", "A", "double")])
    rows = rows.withColumn("source", source).filter("source != ''")
    hg19 = F.col("source").startswith("popv2_")
    moved = lift(rows.filter(hg19), blocks, normalize_contig(F.col("chr")), F.col("pos"), F.col("ref"),
                 F.col("alt"))
    lifted = moved.filter("lift_status = 'lifted'").select(
        "source", "AF", *[F.col(f"lifted_{c}").alias(c) for c in ("chr", "pos", "ref", "alt")])
    alleles = rows.filter(~hg19).select(*lifted.columns).unionByName(lifted)
    keyed = key_records(alleles, upper=True).withColumn("AF", F.nanvl("AF", F.lit(None).cast("double")))
    database = keyed.groupBy(*KEY_COLUMNS).agg(
        *[F.max(F.when(F.col("source") == s, F.col("AF"))).alias(f"{s}_AF") for s in FREQUENCY_SOURCES],
        reduce(add, [F.max((F.col("source") == s).cast("int")) for s in FREQUENCY_SOURCES]).alias("n_sources"))
    database = database.withColumn("max_AF", F.greatest(*[f"{s}_AF" for s in FREQUENCY_SOURCES]))
    unlifted = moved.filter("lift_status != 'lifted'").select(
        "file", "line_no", "allele_index", "chr", "pos", "ref", "alt", F.col("lift_status").alias("status"))
    return database.select(*JOINT_COLUMNS), rejects, unlifted


def build_joint_freq_db(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        overwrite: bool = False) -> DataFrame:
    """hg38 allele frequencies of all population cohorts side by side, hg19 cohorts lifted over.

    ``<out_dir>/unlifted`` lists the hg19 alleles that did not lift.
    """
    db, rejects, unlifted = joint_frequencies(load_table(spark, tables_dir, "freq_vcf"),
                                              load_table(spark, tables_dir, "chain_blocks"))
    out = out_dir or new_output_dir(spark, "joint_freq")
    info = DatabaseInfo("joint_freq", genome="hg38", description="Allele frequencies of all cohorts")
    result = run_build(spark, db, rejects, info, out, "joint_freq", overwrite=overwrite)
    unlifted.write.mode("overwrite").option("compression", "zstd").parquet(f"{out}/unlifted")
    return read_back(spark, result, JOINT_COLUMNS)


# Reference SQL (DuckDB): the highest frequency of each source per key, hg19 alleles lifted.
JOINT_FREQ_DB_SQL = f"""
WITH k AS ({KEYED_DATABASE_SQL.format(records=f'''
WITH r0 AS (SELECT file, line_no, string_split(line, chr(9)) AS f FROM freq_vcf WHERE NOT starts_with(line, '#')),
a AS (SELECT file, line_no, CAST(i AS INTEGER) AS allele_index, f[1] AS chr, TRY_CAST(f[2] AS BIGINT) AS pos,
             upper(f[4]) AS ref, string_split(CASE WHEN f[5] = '.' THEN '' ELSE upper(f[5]) END, ',')[i] AS alt,
             TRY_CAST(string_split(regexp_extract(f[8], '(?:^|;)AF=([^;]*)', 1), ',')[i] AS DOUBLE) AS AF,
             regexp_extract(file, '^({"|".join(FREQUENCY_SOURCES)})_', 1) AS source
      FROM r0, range(1, len(string_split(f[5], ',')) + 1) t(i)
      WHERE len(f) >= 8 AND f[1] NOT IN ('', '.') AND TRY_CAST(f[2] AS BIGINT) >= 0),
l AS (SELECT DISTINCT * FROM ({LIFTOVER_HG19_RECORDS_SQL}) WHERE status = 'lifted'),
records AS (SELECT * FROM a WHERE source <> '' AND NOT starts_with(source, 'popv2_')
            UNION ALL
            SELECT a.file, a.line_no, a.allele_index, l.lifted_chr, l.lifted_pos, upper(l.lifted_ref),
                   upper(l.lifted_alt), a.AF, a.source
            FROM a JOIN l USING (file, line_no, allele_index))''',
    order=INPUT_ORDER, group="file, line_no, allele_index,", columns="source, _seq, _pos, _del, _ins, AF")})
SELECT _seq, _pos, _del, _ins, {", ".join(f"max(AF) FILTER (source = '{s}') AS {s}_AF" for s in FREQUENCY_SOURCES)},
       max(AF) AS max_AF, CAST(count(DISTINCT source) AS INTEGER) AS n_sources
FROM k GROUP BY _seq, _pos, _del, _ins
"""
