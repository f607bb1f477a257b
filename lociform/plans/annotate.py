"""Annotate a user's VCF alleles from built databases (by allele, position, region)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lociform.functions.keys import KEY_COLUMNS
from lociform.operators.intervals import bins_of
from lociform.operators.joins import distinct_keys, lookup_join, maybe_broadcast
from lociform.plans.samples import ALLELE_ID, keyed_sample_alleles
from lociform.session import load_table, new_output_dir
from lociform.sinks.database import GenomeMismatchError, canonical_genome, open_database

SAMPLE_COLUMNS = [*ALLELE_ID, *KEY_COLUMNS]


def annotate_by_key(alleles: DataFrame, db: DataFrame, keys: Sequence[str],
                    columns: Sequence[str], prefix: str = "",
                    wanted: DataFrame | None = None) -> DataFrame:
    """Left join ``alleles`` to a database unique on ``keys``; one output row per allele.

    ``wanted`` may give the distinct keys of ``alleles`` if they are known already.
    """
    slim = db.select(*keys, *[F.col(c).alias(prefix + c) for c in columns])
    return lookup_join(alleles, slim, keys, wanted)


def _sample_alleles_sql() -> str:
    from lociform.plans.common import INPUT_ORDER, KEYED_DATABASE_SQL
    keyed = KEYED_DATABASE_SQL.format(records="""
WITH raw AS (SELECT file, line_no, string_split(line, chr(9)) AS f FROM sample_vcf
             WHERE NOT starts_with(line, '#')),
rec AS (SELECT file, line_no, f[1] AS chr, TRY_CAST(f[2] AS BIGINT) AS pos, f[4] AS ref,
               CASE WHEN f[5] IS NULL THEN [NULL]
                    ELSE string_split(CASE WHEN f[5] = '.' THEN '' ELSE f[5] END, ',') END AS alts
        FROM raw),
records AS (SELECT file, line_no, CAST(i AS INTEGER) AS allele_index, chr, pos, ref, alts[i] AS alt
            FROM rec, range(1, len(alts) + 1) t(i))""",
        order=INPUT_ORDER, group="file, line_no, allele_index,",
        columns="file, line_no, allele_index, chr, pos, _seq, _pos, _del, _ins")
    return f"""
WITH s AS ({keyed}),
k AS (SELECT *, chr IS NOT NULL AND length(chr) > 0 AND pos IS NOT NULL AND pos >= 0 AS ok FROM s)
SELECT file, line_no, allele_index, ok,
       CASE WHEN ok THEN _seq END AS _seq, CASE WHEN ok THEN _pos ELSE -1 END AS _pos,
       CASE WHEN ok THEN _del ELSE -1 END AS _del, CASE WHEN ok THEN _ins END AS _ins
FROM k
"""


# Reference SQL (DuckDB): the user's alleles keyed independently, with an ``ok`` flag.
SAMPLE_ALLELES_SQL = _sample_alleles_sql()

# Reference SQL (DuckDB): sample alleles joined to the clinical database by exact key.
ANNOTATE_BY_VARIANT_SQL = f"""
WITH db AS ({{clinical}}),
k AS ({SAMPLE_ALLELES_SQL})
SELECT k.file, k.line_no, k.allele_index, k._seq, k._pos, k._del, k._ins,
       db.CLNSIG, db.CLNREVSTAT, db.CLNDN
FROM k LEFT JOIN db
  ON k.ok AND k._seq = db._seq AND k._pos = db._pos AND k._del = db._del AND k._ins = db._ins
"""


def _with_clinical(sql: str) -> str:
    from lociform.plans.vcf_sources import CLINICAL_DB_SQL
    return sql.replace("{clinical}", CLINICAL_DB_SQL)


ANNOTATE_BY_VARIANT_SQL = _with_clinical(ANNOTATE_BY_VARIANT_SQL)

# Reference SQL (DuckDB): sample alleles joined to the cohort frequencies by exact key.
ANNOTATE_BY_COHORTF8_SQL = f"""
WITH db AS ({{cohortf8}}),
k AS ({SAMPLE_ALLELES_SQL})
SELECT k.file, k.line_no, k.allele_index, k._seq, k._pos, k._del, k._ins, db.AF, db.AC, db.AN, db.Hom
FROM k LEFT JOIN db
  ON k.ok AND k._seq = db._seq AND k._pos = db._pos AND k._del = db._del AND k._ins = db._ins
"""


def _with_cohortf8(sql: str) -> str:
    from lociform.plans.vcf_sources import COHORTF8_DB_SQL
    return sql.replace("{cohortf8}", COHORTF8_DB_SQL)


ANNOTATE_BY_COHORTF8_SQL = _with_cohortf8(ANNOTATE_BY_COHORTF8_SQL)

# Reference SQL (DuckDB): every (allele, exon) pair whose half-open ranges share a base.
ANNOTATE_BY_REGION_SQL = f"""
WITH k AS ({SAMPLE_ALLELES_SQL})
SELECT k.file, k.line_no, k.allele_index, k._seq, k._pos, k._del, k._ins,
       e.exon_id, e.transcript, e.gene, e.exon_number, e.strand
FROM k LEFT JOIN exons e
  ON k.ok AND e._seq = k._seq AND e.start < e."end" AND k._pos < e."end" AND e.start < k._pos + greatest(k._del, 1)
"""


def annotate_by_variant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User alleles with CLNSIG, CLNREVSTAT and CLNDN of the clinical database (exact key)."""
    from lociform.plans.vcf_sources import build_clinical_db
    db = build_clinical_db(spark, tables_dir)
    alleles = keyed_sample_alleles(load_table(spark, tables_dir, "sample_vcf"))
    out = annotate_by_key(alleles, db, KEY_COLUMNS, ["CLNSIG", "CLNREVSTAT", "CLNDN"])
    return out.select(*SAMPLE_COLUMNS, "CLNSIG", "CLNREVSTAT", "CLNDN")


def annotate_by_cohortf8(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User alleles with the cohort's AF, AC, AN and homozygote count (exact key)."""
    from lociform.plans.vcf_sources import build_cohortf8_db
    alleles = keyed_sample_alleles(load_table(spark, tables_dir, "sample_vcf"))
    columns = ["AF", "AC", "AN", "Hom"]
    return annotate_by_key(alleles, build_cohortf8_db(spark, tables_dir), KEY_COLUMNS, columns).select(
        *SAMPLE_COLUMNS, *columns)


def annotate_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User alleles with the hg38 phyloP score at their key position."""
    from lociform.plans.tracks import build_phylop_db
    db = build_phylop_db(spark, tables_dir).filter(F.col("genome") == "hg38")
    alleles = keyed_sample_alleles(load_table(spark, tables_dir, "sample_vcf"))
    out = annotate_by_key(alleles, db.withColumnRenamed("score", "phylop_score"),
                          ["_seq", "_pos"], ["phylop_score"])
    return out.select(*SAMPLE_COLUMNS, "phylop_score")


REGION_BIN = 1 << 16


def annotate_by_region(alleles: DataFrame, regions: DataFrame, columns: Sequence[str],
                       bin_size: int = REGION_BIN) -> DataFrame:
    """One row per (allele, overlapping region); alleles overlapping none keep one null row.

    An allele covers ``[_pos, _pos + max(_del, 1))``; a region ``[_start, _end)``, which matches nothing
    if it is empty. Both are cut into bins and equi-joined on ``(_seq, bin)``. A pair counts in the first
    bin that both share. An allele within one bin is settled by its one join; the few that reach further
    are first cut at the bins and put together again. The regions are broadcast when their binned size is
    within the checked limit.
    """
    end = F.col("_pos") + F.greatest(F.col("_del"), F.lit(1))
    regions = regions.filter(F.col("_end") > F.col("_start"))
    binned = maybe_broadcast(regions.select(
        F.col("_seq").alias("_rseq"), "_start", "_end", *columns,
        F.explode(bins_of(F.col("_start"), F.col("_end"), bin_size)).alias("_rbin")))
    rows = alleles.withColumns({"_bins": bins_of(F.col("_pos"), end, bin_size), "_aend": end})
    near, far = F.coalesce(F.size("_bins"), F.lit(1)) <= 1, F.size("_bins") > 1

    def overlapping(df: DataFrame, how: str) -> DataFrame:
        first_bin = F.floor(F.greatest(F.col("_pos"), F.col("_start")) / bin_size)
        return df.join(binned, (F.col("_seq") == F.col("_rseq")) & (F.col("_bin") == F.col("_rbin"))
                       & (F.col("_pos") < F.col("_end")) & (F.col("_start") < F.col("_aend"))
                       & (F.col("_bin") == first_bin), how)

    out = overlapping(rows.filter(near).withColumn("_bin", F.get("_bins", 0)), "left").select(*alleles.columns, *columns)
    hit = F.struct(*columns)
    wide = rows.filter(far).withColumn("_row", F.monotonically_increasing_id())
    wide = overlapping(wide.withColumn("_bin", F.explode("_bins")), "left").groupBy("_row", *alleles.columns).agg(
        F.collect_list(F.when(F.col("_rseq").isNotNull(), hit)).alias("_hits"))
    wide = wide.select(*alleles.columns, F.explode_outer("_hits").alias("_hit"))
    return out.unionByName(wide.select(*alleles.columns, *[F.col("_hit")[c].alias(c) for c in columns]))


EXON_COLUMNS = ["exon_id", "transcript", "gene", "exon_number", "strand"]


def annotate_by_exon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User alleles with every exon they overlap (one row per overlap)."""
    alleles = keyed_sample_alleles(load_table(spark, tables_dir, "sample_vcf"))
    exons = load_table(spark, tables_dir, "exons").select(
        "_seq", F.col("start").alias("_start"), F.col("end").alias("_end"), *EXON_COLUMNS)
    out = annotate_by_region(alleles, exons, EXON_COLUMNS)
    return out.select(*SAMPLE_COLUMNS, *EXON_COLUMNS)


@dataclass(frozen=True)
class Source:
    """One database to annotate from: its location, key kind, columns and output prefix."""
    prefix: str
    root: str
    kind: str
    columns: tuple[str, ...]
    genome: str


class MixedAssemblyError(GenomeMismatchError):
    """Raised when databases of different assemblies are requested together."""


def annotate_many(spark: SparkSession, alleles: DataFrame, sources: Sequence[Source],
                  genome: str = "hg38") -> DataFrame:
    """Chain left joins from several databases; columns are ``<prefix>_<column>``.

    Every database's manifest must name ``genome``; anything else fails the job
    before any join runs.
    """
    wanted = canonical_genome(genome)
    bad = [s.prefix for s in sources if canonical_genome(s.genome) != wanted]
    if bad:
        raise MixedAssemblyError(f"databases {bad} are not {wanted}")
    out = alleles
    allele_keys = distinct_keys(alleles, KEY_COLUMNS)
    for s in sources:
        db = open_database(spark, s.root, genome=wanted)
        keys = KEY_COLUMNS if s.kind == "VARIANT" else ["_seq", "_pos"]
        out = annotate_by_key(out, db, keys, list(s.columns), prefix=f"{s.prefix}_",
                              wanted=allele_keys.select(*keys).distinct())
    return out


def build_annotation_sources(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> list[Source]:
    """Build the hg38 databases used by ``annotate_vcf`` and describe them."""
    from lociform.plans.genome import build_snp_db
    from lociform.plans.text_sources import build_whole_genome_db
    from lociform.plans.tracks import build_phylop_db
    from lociform.plans.vcf_sources import build_clinical_db, build_popv4_db
    base = out_dir or new_output_dir(spark, "annotation_sources")
    build_clinical_db(spark, tables_dir, f"{base}/clinical")
    build_popv4_db(spark, tables_dir, f"{base}/popv4")
    build_whole_genome_db(spark, tables_dir, f"{base}/whole_genome")
    build_snp_db(spark, tables_dir, f"{base}/snp")
    build_phylop_db(spark, tables_dir, f"{base}/phylop")
    return [
        Source("clinical", f"{base}/clinical/database", "VARIANT", ("CLNSIG",), "hg38"),
        Source("popv4_exomes", f"{base}/popv4/database/cohort=exomes", "VARIANT", ("AF",), "hg38"),
        Source("popv4_genomes", f"{base}/popv4/database/cohort=genomes", "VARIANT", ("AF",), "hg38"),
        Source("whole_genome", f"{base}/whole_genome/database/genome=hg38", "VARIANT", ("phred",),
               "hg38"),
        Source("snp", f"{base}/snp/database", "VARIANT", ("rs",), "hg38"),
        Source("phylop", f"{base}/phylop/database/genome=hg38", "POSITION", ("score",), "hg38"),
    ]


ANNOTATE_VCF_COLUMNS = [*SAMPLE_COLUMNS, "clinical_CLNSIG", "popv4_exomes_AF", "popv4_genomes_AF",
                        "whole_genome_phred", "snp_rs", "phylop_score"]


def annotate_vcf(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """User alleles annotated from the clinical, frequency, score, SNP and phyloP databases."""
    sources = build_annotation_sources(spark, tables_dir, out_dir)
    alleles = keyed_sample_alleles(load_table(spark, tables_dir, "sample_vcf"))
    return annotate_many(spark, alleles, sources).select(*ANNOTATE_VCF_COLUMNS)
