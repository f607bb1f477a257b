"""Jobs that read the reference genome: tiles, REF checks, normalisation, dbSNP-style ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lociform.functions.contig import accession_to_contig, normalize_contig
from lociform.functions.keys import KEY_COLUMNS, add_variant_key
from lociform.operators.reference import (DEFAULT_FLANK, align_long_references, check_reference,
                                          extended_tiles_from_lines, genome_bases, join_tiles,
                                          left_align, window)
from lociform.plans.common import read_back, run_build, split_valid, unique_by_key
from lociform.plans.samples import ALLELE_ID, sample_alleles
from lociform.session import cut_lineage, load_table
from lociform.sinks.database import DatabaseInfo
from lociform.sources.fasta import DEFAULT_TILE, genome_tiles
from lociform.sources.lines import select_files
from lociform.sources.vcf import InfoField, extract_info, split_alleles, vcf_records


# Reference SQL (DuckDB) for 10,000-base genome tiles: contigs rebuilt from the FASTA lines.
GENOME_TILES_SQL = r"""
WITH g AS (SELECT file, line_no, line,
                  max(CASE WHEN starts_with(line, '>') THEN line_no END)
                      OVER (PARTITION BY file ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS h
           FROM genome_fasta),
names AS (SELECT file, line_no AS h,
                 regexp_replace(regexp_split_to_array(trim(substr(line, 2)), '\s+')[1], '^>', '') AS raw
          FROM genome_fasta WHERE starts_with(line, '>')),
contigs AS (SELECT CASE WHEN regexp_replace(n.raw, '^chr', '') = 'MT' THEN 'M'
                        ELSE regexp_replace(n.raw, '^chr', '') END AS contig,
                   string_agg(upper(regexp_replace(g.line, '\s', '', 'g')), '' ORDER BY g.line_no) AS seq
            FROM g JOIN names n ON g.file = n.file AND g.h = n.h
            WHERE NOT starts_with(g.line, '>')
            GROUP BY 1)
SELECT contig AS _seq, CAST(t AS INTEGER) AS tile, substr(seq, (t * 10000 + 1)::INTEGER, 10000) AS bases,
       CAST(length(seq) AS BIGINT) AS contig_length
FROM contigs, range(0, CAST(ceil(length(seq) / 10000.0) AS BIGINT)) r(t)
WHERE length(seq) > 0
"""


def genome_tiles_job(spark: SparkSession, tables_dir: str, tile: int = DEFAULT_TILE) -> DataFrame:
    """The genome FASTA as ``_seq, tile, bases, contig_length`` tiles of ``tile`` bases."""
    return genome_tiles(load_table(spark, tables_dir, "genome_fasta"), tile)


def normalize_alleles(rows: DataFrame, ext: DataFrame, exact: bool = True) -> DataFrame:
    """Check REF, repair it, left-align and key rows with ``chr, pos, ref, alt``.

    Adds ``ref_status, norm_pos, norm_ref, norm_alt`` and the key of the
    normalised allele.  One pass moves an indel at most one flank to the left;
    with ``exact`` the rows that used up the flank (repeats longer than it) are
    continued from where they stopped, pass after pass, until every indel is
    at its leftmost position.  The aligned rows are checkpointed to the shared
    folder first, so looking for such rows does not recompute the pipeline.
    """
    seq = normalize_contig(F.col("chr"))
    checked = check_reference(rows.withColumn("_nseq", seq), ext, "_nseq", "pos", "ref", "alt")
    aligned = left_align(checked, "_nseq", "pos", "ref", "alt").drop("g_start", "g_bases", "g_len")
    if exact:
        aligned = cut_lineage(aligned)
        # A REF that reaches beyond its tile is compared with all tiles that it covers.
        beyond = (F.length("ref") > DEFAULT_FLANK) & (F.col("ref_status") == "unchecked")
        far = aligned.filter(beyond)
        if not far.isEmpty():
            far = far.drop("ref_status", "norm_pos", "norm_ref", "norm_alt", "norm_exhausted")
            far = align_long_references(far, ext, "_nseq", "pos", "ref", "alt")
            aligned = aligned.filter(~F.coalesce(beyond, F.lit(False))).unionByName(cut_lineage(
                far.drop("g_start", "g_bases", "g_len")))
        done = aligned.filter(~F.col("norm_exhausted"))
        todo = aligned.filter(F.col("norm_exhausted"))
        while not todo.isEmpty():
            again = (todo.withColumns({"pos": F.col("norm_pos").cast("long"), "ref": F.col("norm_ref"),
                                       "alt": F.col("norm_alt")})
                     .drop("norm_pos", "norm_ref", "norm_alt", "norm_exhausted"))
            again = join_tiles(again, ext, F.col("_nseq"), F.col("pos") - 1)
            again = cut_lineage(left_align(again, "_nseq", "pos", "ref", "alt")
                                .drop("g_start", "g_bases", "g_len"))
            done = done.unionByName(again.filter(~F.col("norm_exhausted")))
            todo = again.filter(F.col("norm_exhausted"))
        aligned = done
    keyed = add_variant_key(aligned, F.col("chr"), F.col("norm_pos"), F.col("norm_ref"),
                            F.col("norm_alt"))
    return keyed.drop("_nseq", "norm_exhausted")


NORMALIZE_COLUMNS = [*ALLELE_ID, "ref_status", "norm_pos", "norm_ref", "norm_alt", *KEY_COLUMNS]


def normalize_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User VCF alleles split, checked against the genome, left-aligned and keyed."""
    ext = extended_tiles_from_lines(load_table(spark, tables_dir, "genome_fasta"))
    alleles = sample_alleles(load_table(spark, tables_dir, "sample_vcf")).drop(*KEY_COLUMNS)
    valid = F.col("chr").isNotNull() & (F.col("chr") != "") & (F.col("pos") >= 0)
    good = normalize_alleles(alleles.filter(valid), ext)
    bad = alleles.filter(~F.coalesce(valid, F.lit(False))).select(
        *ALLELE_ID, F.lit("unchecked").alias("ref_status"), F.col("pos").cast("int").alias("norm_pos"),
        F.upper("ref").alias("norm_ref"), F.upper("alt").alias("norm_alt"), "chr")
    bad = add_variant_key(bad, F.col("chr"), F.col("norm_pos"), F.col("norm_ref"), F.col("norm_alt"))
    return good.select(*NORMALIZE_COLUMNS).unionByName(bad.select(*NORMALIZE_COLUMNS))


SNP_COLUMNS = [*KEY_COLUMNS, "rs"]


def snp_database(lines: DataFrame, genome_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    ext = extended_tiles_from_lines(genome_lines)
    rec = vcf_records(lines).withColumn("chr", accession_to_contig(F.col("CHROM")))
    kept, rejects = split_valid(rec, F.coalesce(
        F.col("reject"), F.when(F.col("chr").isNull(), F.lit("scaffold or unknown contig"))))
    rows = split_alleles(kept.drop("reject"))
    rows = extract_info(rows, [InfoField("RS", "1", "bigint", "rs")])
    rows = rows.select("file", "line_no", "allele_index", "chr", F.col("POS").alias("pos"),
                       F.col("REF").alias("ref"), F.col("ALT").alias("alt"), "rs")
    normal = normalize_alleles(rows, ext)
    return unique_by_key(normal, SNP_COLUMNS), rejects


def build_snp_db(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 overwrite: bool = False) -> DataFrame:
    """hg38 reference-SNP ids: accessions renamed, scaffolds dropped, REF repaired, left-aligned."""
    db, rejects = snp_database(load_table(spark, tables_dir, "snp_vcf"),
                               load_table(spark, tables_dir, "genome_fasta"))
    result = run_build(spark, db, rejects, DatabaseInfo("snp", genome="hg38"), out_dir, "snp",
                       overwrite=overwrite)
    return read_back(spark, result, SNP_COLUMNS)


def hg38_vcf_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every hg38 VCF among the input tables."""
    freq = select_files(load_table(spark, tables_dir, "freq_vcf"), r"^(popv4_|cohortf8_)")
    somatic = select_files(load_table(spark, tables_dir, "somatic_vcf"), r"_grch38_")
    return (freq.unionByName(load_table(spark, tables_dir, "clinical_vcf"))
            .unionByName(somatic).unionByName(load_table(spark, tables_dir, "sample_vcf")))


def reference_status(records: DataFrame, ext: DataFrame) -> DataFrame:
    """Per record: ``unknown``, ``match``, ``swap`` or ``mismatch`` of REF against the genome.

    A REF longer than a tile's flank is compared with all tiles that it covers.
    """
    long = F.coalesce(F.length("REF") > DEFAULT_FLANK, F.lit(False))
    ref = F.upper(F.coalesce(F.col("REF"), F.lit("")))
    far = genome_bases(records.filter(long), ext, normalize_contig(F.col("CHROM")), F.col("POS") - 1,
                       F.length("REF"))
    far_status = (F.when(F.col("_bases").isNull() | ~ref.rlike("^[ACGTN]+$"), "unknown")
                  .when(ref == F.col("_bases"), "match")
                  .when(F.array_contains(F.split(F.upper(F.coalesce(F.col("ALT"), F.lit(""))), ","),
                                         F.col("_bases")), "swap").otherwise("mismatch"))
    return _near_reference_status(records.filter(~long), ext).select("file", "status").unionByName(
        far.select("file", far_status.alias("status")))


def _near_reference_status(records: DataFrame, ext: DataFrame) -> DataFrame:
    start = F.col("POS") - 1
    ref = F.upper(F.coalesce(F.col("REF"), F.lit("")))
    joined = join_tiles(records.withColumn("_nseq", normalize_contig(F.col("CHROM"))), ext,
                        F.col("_nseq"), F.greatest(start, F.lit(0)))
    g = window(start, F.length(ref))
    alts = F.split(F.upper(F.coalesce(F.col("ALT"), F.lit(""))), ",")
    known = (F.col("g_len").isNotNull() & F.col("POS").isNotNull() & (start >= 0)
             & (start + F.length(ref) <= F.col("g_len")) & ref.rlike("^[ACGTN]+$") & g.isNotNull())
    status = (F.when(~F.coalesce(known, F.lit(False)), F.lit("unknown"))
              .when(ref == g, F.lit("match"))
              .when(F.array_contains(alts, g), F.lit("swap"))
              .otherwise(F.lit("mismatch")))
    return joined.withColumn("status", status)


# Reference SQL (DuckDB): whole contigs rebuilt from the FASTA lines, then the REF test.
REFERENCE_MISMATCH_SQL = r"""
WITH g AS (SELECT file, line_no, line,
                  max(CASE WHEN starts_with(line, '>') THEN line_no END)
                      OVER (PARTITION BY file ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS h
           FROM genome_fasta),
names AS (SELECT file, line_no AS h,
                 regexp_replace(regexp_split_to_array(trim(substr(line, 2)), '\s+')[1], '^>', '') AS raw
          FROM genome_fasta WHERE starts_with(line, '>')),
contigs AS (SELECT CASE WHEN regexp_replace(n.raw, '^chr', '') = 'MT' THEN 'M'
                        ELSE regexp_replace(n.raw, '^chr', '') END AS contig,
                   string_agg(upper(regexp_replace(g.line, '\s', '', 'g')), '' ORDER BY g.line_no) AS seq
            FROM g JOIN names n ON g.file = n.file AND g.h = n.h
            WHERE NOT starts_with(g.line, '>')
            GROUP BY 1),
lines AS (SELECT file, line FROM freq_vcf
          WHERE starts_with(file, 'popv4_') OR starts_with(file, 'cohortf8_')
          UNION ALL SELECT file, line FROM clinical_vcf
          UNION ALL SELECT file, line FROM somatic_vcf WHERE contains(file, '_grch38_')
          UNION ALL SELECT file, line FROM sample_vcf),
rec AS (SELECT file, string_split(line, chr(9)) AS f FROM lines WHERE NOT starts_with(line, '#')),
v AS (SELECT file, CASE WHEN regexp_replace(f[1], '^chr', '') = 'MT' THEN 'M'
                        ELSE regexp_replace(f[1], '^chr', '') END AS contig,
             TRY_CAST(f[2] AS BIGINT) AS pos, upper(coalesce(f[4], '')) AS ref,
             string_split(upper(coalesce(f[5], '')), ',') AS alts
      FROM rec),
s AS (SELECT v.*, c.seq,
             CASE WHEN c.seq IS NOT NULL AND v.pos >= 1 AND v.pos - 1 + length(v.ref) <= length(c.seq)
                       AND regexp_full_match(v.ref, '[ACGTN]+')
                  THEN substr(c.seq, v.pos::INTEGER, length(v.ref)) END AS g
      FROM v LEFT JOIN contigs c ON v.contig = c.contig)
SELECT file, CASE WHEN g IS NULL THEN 'unknown' WHEN ref = g THEN 'match'
                  WHEN list_contains(alts, g) THEN 'swap' ELSE 'mismatch' END AS status,
       count(*) AS n_records
FROM s GROUP BY 1, 2
"""


def reference_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hg38 VCF file and status, how many records match, swap, mismatch or are unknown."""
    ext = extended_tiles_from_lines(load_table(spark, tables_dir, "genome_fasta"))
    records = vcf_records(hg38_vcf_lines(spark, tables_dir))
    return (reference_status(records, ext).groupBy("file", "status")
            .agg(F.count(F.lit(1)).alias("n_records")))
