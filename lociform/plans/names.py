"""Resolve variants that are known only by an HGVS name, genomic or coding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lociform.functions.contig import accession_to_contig, normalize_contig
from lociform.functions.keys import KEY_COLUMNS
from lociform.functions.text import complement
from lociform.operators.joins import maybe_broadcast
from lociform.operators.reference import extended_tiles_from_lines
from lociform.plans.curated import splice_mutation_rows
from lociform.plans.genome import normalize_alleles
from lociform.plans.vcf_export import with_ref_and_alt
from lociform.session import load_table, stored
from lociform.sources.lines import select_files
from lociform.sources.vcf import info_value, vcf_records

#: Sequence, g or c, first and last position with their offsets, and the change.
NAME = (r"^([^:\s]+):([gc])\.([0-9]{1,9})([+-][0-9]{1,9})?(?:_([0-9]{1,9})([+-][0-9]{1,9})?)?"
        r"(?:([ACGTacgt]+)>([ACGTacgt]+)|(delins|ins)([ACGTacgt]+)|(del|dup))$")


def coding_places(places: DataFrame, exons: DataFrame) -> DataFrame:
    """Where coding positions lie: ``sequence, n, _seq, strand, base`` (0-based, of each ``sequence, n``)."""
    ex = maybe_broadcast(exons.select(F.col("transcript").alias("sequence"), "_seq", "strand", "start", "end",
                                      F.col("coding_start").alias("first")))
    past = F.col("n") - F.col("first")
    base = F.when(F.col("strand") == "-", F.col("end") - 1 - past).otherwise(F.col("start") + past)
    found = places.distinct().join(ex, "sequence").filter((past >= 0) & (past < F.col("end") - F.col("start")))
    return found.groupBy("sequence", "n").agg(F.min(F.struct("_seq", "strand", base.alias("base"))).alias("at")).select(
        "sequence", "n", "at.*")


def located_changes(names: DataFrame, exons: DataFrame) -> DataFrame:
    """Parse ``name``: the bases ``[_pos, _pos + _del)`` that it is about, and what it says of them.

    ``expected`` are the bases that the name says are there, ``new`` those that replace them, both on the
    forward strand, and ``kind`` is ``>``, ``del``, ``dup``, ``delins`` or ``ins``. ``_seq`` is null if the
    name has another form or can't be placed.
    """
    parts = {c: F.nullif(F.regexp_extract("name", NAME, k), F.lit("")) for k, c in enumerate(
        ["sequence", "scale", "n", "off", "n2", "off2", "expected", "new", "kind", "new2", "kind2"], 1)}
    p = names.select("name", *[v.alias(c) for c, v in parts.items()])
    ranged = F.col("n2").isNotNull()
    p = p.select("name", "sequence", "scale", F.upper("expected").alias("expected"),
                 F.upper(F.coalesce("new", "new2", F.lit(""))).alias("new"),
                 F.coalesce("kind", "kind2", F.lit(">")).alias("kind"), ranged.alias("ranged"),
                 F.col("n").cast("long").alias("n"), F.coalesce(F.col("off").cast("long"), F.lit(0)).alias("off"),
                 F.coalesce("n2", "n").cast("long").alias("n2"),
                 F.coalesce(F.when(ranged, F.col("off2")).otherwise(F.col("off")).cast("long"), F.lit(0)).alias("off2"))
    coding = F.col("scale") == "c"
    places = stored(coding_places(p.filter(coding).select("sequence", F.explode(F.array("n", "n2")).alias("n")), exons),
                    "coding-places")
    one, two = (places.toDF("sequence", n, f"_seq_{n}", f"strand_{n}", f"base_{n}") for n in ("n", "n2"))
    p = p.join(one, ["sequence", "n"], "left").join(two, ["sequence", "n2"], "left")
    minus = coding & (F.col("strand_n") == "-")
    sign = F.when(minus, -1).otherwise(1)
    a = F.when(coding, F.col("base_n") + sign * F.col("off")).otherwise(F.col("n") - 1)
    b = F.when(coding, F.col("base_n2") + sign * F.col("off2")).otherwise(F.col("n2") - 1)
    # A substitution names its bases and only the first place.
    b = F.when(F.col("kind") == ">", a + sign * (F.length("expected") - 1)).otherwise(b)
    genomic = F.coalesce(accession_to_contig(F.col("sequence")), normalize_contig(F.col("sequence")))
    insertion = F.col("kind") == "ins"
    possible = (coding | ((F.col("off") == 0) & (F.col("off2") == 0))) & ((b - a) * sign >= 0) & F.when(
        insertion, (b - a) * sign == 1).otherwise(~((F.col("kind") == ">") & F.col("ranged")))
    seq = F.when(coding, F.when(F.col("_seq_n") == F.col("_seq_n2"), F.col("_seq_n"))).otherwise(genomic)

    def forward(c):
        return F.when(minus, F.reverse(complement(F.col(c)))).otherwise(F.col(c)).alias(c)
    return p.select("name", "kind", forward("expected"), forward("new"),
                    F.when(possible & (F.least(a, b) >= 0), seq).alias("_seq"),
                    F.when(insertion, F.greatest(a, b)).otherwise(F.least(a, b)).cast("int").alias("_pos"),
                    F.when(insertion, 0).otherwise(F.abs(b - a) + 1).cast("int").alias("_del"))


def resolve_names(names: DataFrame, exons: DataFrame, genome_lines: DataFrame) -> DataFrame:
    """The key of every distinct ``name``: ``name, status`` and the key columns.

    ``status`` is ``resolved``, ``mismatch`` if the genome has other bases than the name says, or
    ``unresolved`` for other forms, unknown sequences, impossible places and names that change nothing.
    Only resolved names have a key, that of the leftmost equivalent allele.
    """
    placed = stored(located_changes(names.select("name").distinct(), exons), "placed-names")
    # Without inserted bases, REF is the base before and the deleted ones; at a contig's start, one behind them.
    found = with_ref_and_alt(placed.filter("_seq IS NOT NULL").withColumn("_ins", F.lit("")), genome_lines)
    first = F.col("_pos") == 0
    old = F.when(first, F.substring("ref", F.lit(1), F.col("_del"))).otherwise(F.substring("ref", 2, 1 << 30))
    new = F.when(F.col("kind") == "dup", F.concat(old, old)).otherwise(F.col("new"))
    status = F.when(F.col("reason").isNotNull() | (new == F.coalesce("expected", old)), "unresolved").when(
        F.col("expected") != old, "mismatch").otherwise("resolved")
    judged = stored(found.select("name", status.alias("status"), "chr", F.col("pos").cast("long").alias("pos"), "ref",
                                 F.when(first, F.concat(new, "alt")).otherwise(F.concat("alt", new)).alias("alt")),
                    "judged-names")
    keyed = normalize_alleles(judged.filter("status = 'resolved'"), extended_tiles_from_lines(genome_lines))
    rest = judged.filter("status != 'resolved'").select("name", "status").union(
        placed.filter("_seq IS NULL").select("name", F.lit("unresolved")))
    return keyed.select("name", "status", *KEY_COLUMNS).unionByName(rest, allowMissingColumns=True)


def resolve_variant_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve all names in the clinical, somatic (hg38) and splice-mutation files."""
    def named(lines, key):
        return vcf_records(lines).select(info_value(F.col("INFO"), key).alias("name"))
    somatic = select_files(load_table(spark, tables_dir, "somatic_vcf"), r"_grch38_")
    names = named(load_table(spark, tables_dir, "clinical_vcf"), "CLNHGVS").union(named(somatic, "HGVSG")).union(
        splice_mutation_rows(load_table(spark, tables_dir, "curated_lines")).select("mutation"))
    names = names.select(F.regexp_replace("name", r"^\s+|\s+$", "").alias("name")).filter("name != ''")
    return resolve_names(names, load_table(spark, tables_dir, "exons"), load_table(spark, tables_dir, "genome_fasta"))
