"""Jobs that write VCF files: a user's files with annotations added, and a database as VCF."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lociform.functions.contig import normalize_contig
from lociform.functions.keys import KEY_COLUMNS
from lociform.operators.reference import (DEFAULT_FLANK, extended_tiles_from_lines, genome_bases, join_tiles,
                                          window)
from lociform.plans.annotate import annotate_vcf
from lociform.plans.vcf_sources import build_clinical_db
from lociform.session import load_table, new_output_dir, stored
from lociform.sinks.export import export_vcf
from lociform.sinks.text_files import write_text_files

#: The columns that annotation adds, with their VCF type and what they say.
ANNOTATIONS = {
    "clinical_CLNSIG": ("String", "Clinical significance"),
    "popv4_exomes_AF": ("Float", "Allele frequency in population exomes"),
    "popv4_genomes_AF": ("Float", "Allele frequency in population genomes"),
    "whole_genome_phred": ("Float", "Scaled deleteriousness score"),
    "snp_rs": ("Integer", "Reference SNP id"),
    "phylop_score": ("Float", "Conservation score of the position"),
}
#: How characters with a meaning in INFO are written inside a value.
ESCAPES = {",": "%2C", ";": "%3B", "=": "%3D", " ": "%20"}


def info_additions(annotated: DataFrame, columns: list[str]) -> DataFrame:
    """``file, line_no, added``: INFO entries ``column=v1,v2`` with one value for each ALT allele of a line.

    A missing value is ``.``; a column without any value is left out, and ``added`` is null without entries.
    """
    def text(column):
        value = F.col(column).cast("string")
        for sign, code in ESCAPES.items():
            value = F.replace(value, F.lit(sign), F.lit(code))
        return value.alias(column)

    alleles = annotated.groupBy("file", "line_no").agg(
        F.array_sort(F.collect_list(F.struct("allele_index", *map(text, columns)))).alias("a"))
    entries = [F.when(F.exists(F.col("a")[c], F.isnotnull), F.concat(
        F.lit(f"{c}="), F.array_join(F.col("a")[c], ",", "."))) for c in columns]
    added = F.concat_ws(";", *entries)
    return alleles.select("file", "line_no", F.when(added != "", added).alias("added"))


def annotated_lines(lines: DataFrame, annotated: DataFrame) -> DataFrame:
    """The lines of VCF files with the annotations in INFO: ``file, line_no, line, output_no``.

    ``output_no`` orders a file's lines; new header lines, right before ``#CHROM``, have no ``line_no``.
    """
    fields = F.split("line", "\t")
    info = F.get(fields, 7)
    new = F.when(info.isin(".", ""), F.col("added")).otherwise(F.concat(info, F.lit(";"), "added"))
    data = ~F.col("line").startswith("#") & (F.size(fields) >= 8) & F.col("added").isNotNull()
    step = len(ANNOTATIONS) + 1
    body = lines.select("file", "line_no", "line").join(
        info_additions(annotated, list(ANNOTATIONS)), ["file", "line_no"], "left").select(
        "file", "line_no", F.when(data, F.array_join(F.concat(
            F.slice(fields, 1, 7), F.array(new), F.slice(fields, 9, 1 << 30)), "\t")).otherwise(F.col("line")).alias("line"),
        (F.col("line_no") * step).alias("output_no"))
    definitions = F.array(*[F.lit(f'##INFO=<ID={name},Number=A,Type={kind},Description="{says}">')
                            for name, (kind, says) in ANNOTATIONS.items()])
    heads = lines.filter(F.col("line").startswith("#CHROM")).groupBy("file").agg(F.min("line_no").alias("chrom"))
    added = heads.select("file", "chrom", F.posexplode(definitions).alias("nth", "line")).select(
        "file", F.lit(None).cast("long").alias("line_no"), "line",
        (F.col("chrom") * step - len(ANNOTATIONS) + F.col("nth")).alias("output_no"))
    return body.union(added)


def write_annotated_vcf(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        compression: str | None = None) -> DataFrame:
    """Write the user's VCF files back with the annotations of all hg38 databases in INFO.

    There is one file per input file below ``<out>/vcf``, and the result has its data lines as written.
    """
    out = out_dir or new_output_dir(spark, "annotated-vcf")
    annotated = annotate_vcf(spark, tables_dir, f"{out}/databases")
    lines = stored(annotated_lines(load_table(spark, tables_dir, "sample_vcf"), annotated), "annotated-lines")
    write_text_files(lines.select("file", F.col("output_no").alias("line_no"), "line"), f"{out}/vcf", compression)
    return lines.filter(F.col("line_no").isNotNull() & ~F.col("line").startswith("#")).select("file", "line_no", "line")


def with_ref_and_alt(rows: DataFrame, genome_lines: DataFrame) -> DataFrame:
    """Give keyed variants their ``chr, pos, ref, alt`` back, and ``reason`` where the genome lacks the bases.

    A pure insertion or deletion gets the base before it, or at a contig's start the base behind it.
    """
    ext = extended_tiles_from_lines(genome_lines)
    start, both = F.greatest(F.col("_pos") - 1, F.lit(0)), (F.col("_del") > 0) & (F.col("_ins") != "")
    first = F.col("_pos") == 0
    length = F.col("_del") + F.when(first & both, 0).otherwise(1)
    near = length <= DEFAULT_FLANK
    found = join_tiles(rows.filter(near), ext, F.col("_seq"), start).withColumn("_bases", window(start, length)).drop(
        "g_start", "g_bases", "g_len").unionByName(genome_bases(rows.filter(~near), ext, F.col("_seq"), start, length))
    bases, ins = F.col("_bases"), F.col("_ins")
    deleted = F.when(first, F.substring(bases, F.lit(1), F.col("_del"))).otherwise(F.substring(bases, 2, 1 << 30))
    return found.withColumns({
        "chr": F.concat(F.lit("chr"), "_seq"),
        "pos": F.when(both, F.col("_pos") + 1).otherwise(F.greatest(F.col("_pos"), F.lit(1))),
        "ref": F.when(both, deleted).otherwise(bases),
        "alt": F.when(both, ins).when(first, F.concat(ins, F.substring(bases, -1, 1))).otherwise(
            F.concat(F.substring(bases, 1, 1), ins)),
        "reason": F.when(bases.isNull() | (F.col("_pos") < 0) | (F.length(bases) < length),
                         F.lit("bases are not in the genome"))}).drop("_bases")


def genome_contigs(genome_lines: DataFrame) -> list[tuple[str, int]]:
    """Name (with ``chr``) and length of the genome's contigs, in its order."""
    name = normalize_contig(F.regexp_extract("line", r"^>\s*(\S+)", 1))
    order = genome_lines.filter(F.col("line").startswith(">")).select(name.alias("g_seq"), "file", "line_no")
    lengths = extended_tiles_from_lines(genome_lines).groupBy("g_seq").agg(F.max("g_len").alias("n"))
    rows = order.join(lengths, "g_seq").groupBy("g_seq", "n").agg(F.min(F.struct("file", "line_no")).alias("at"))
    return [("chr" + r["g_seq"], r["n"]) for r in rows.orderBy("at").collect()]


def export_database_vcf(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        compression: str | None = None) -> DataFrame:
    """Export the clinical database as one VCF file, with REF and ALT restored from the genome.

    The file is below ``<out>/vcf``; rows that the genome has no bases for are in ``<out>/rejects``.
    """
    out = out_dir or new_output_dir(spark, "exported-vcf")
    genome = load_table(spark, tables_dir, "genome_fasta")
    db = build_clinical_db(spark, tables_dir, f"{out}/clinical").select(*KEY_COLUMNS, "CLNSIG")
    rows = stored(with_ref_and_alt(db, genome), "vcf-records")
    rows.filter("reason IS NOT NULL").select(*db.columns, "reason").write.parquet(f"{out}/rejects")
    good = rows.filter("reason IS NULL").drop("reason")
    export_vcf(good.withColumn("info", F.concat(F.lit("CLNSIG="), "CLNSIG")), genome_contigs(genome),
               ['##INFO=<ID=CLNSIG,Number=.,Type=String,Description="Clinical significance">'],
               f"{out}/vcf", compression, "clinical.vcf")
    return good.select(*KEY_COLUMNS, "chr", "pos", "ref", "alt", "CLNSIG")
