"""Jobs on alleles, genes and regions against hand-made rows and models. All rows are made up."""

import gzip
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lociform.operators.hgvs import resolve_hgvs
from lociform.operators.joins import lookup_join
from lociform.operators.reference import extended_tiles_from_lines
from lociform.plans import vcf_sources
from lociform.plans.annotate import ( MixedAssemblyError, Source, annotate_by_exon,
                                     annotate_many)
from lociform.plans.catalog import describe_database_columns
from lociform.plans.cohorts import cohort_frequencies, pathogenic_carriers
from lociform.plans.genome import normalize_alleles, reference_status
from lociform.plans.vcf_sources import import_vcf
from lociform.sinks.database import DatabaseInfo, read_manifest, write_database
from lociform.sources.vcf import vcf_records

LINES = "file string, line_no long, line string"


@pytest.fixture(scope="module")
def contig():
    rng = random.Random(5)
    return "AC" + "".join(rng.choice("ACGT") for _ in range(24_998))


@pytest.fixture(scope="module")
def tiles(spark, contig):
    fasta = [("g.fa", 1, ">chr1 made up")] + [("g.fa", 2 + i // 60, contig[i:i + 60])
                                              for i in range(0, len(contig), 60)]
    return extended_tiles_from_lines(spark.createDataFrame(fasta, LINES))


def leftmost_deletion(genome, start, length):
    """Position, REF and ALT of a deletion after moving it left one base at a time."""
    while start > 1 and genome[start - 1] == genome[start + length - 1]:
        start -= 1
    return start, genome[start - 1:start + length], genome[start - 1]


def test_alleles_at_a_contig_start_and_longer_than_a_tile_flank(spark, tiles, contig):
    long_ref = contig[9_499:11_999]
    rows = [("deletion", "chr1", 9_500, long_ref, long_ref[0]),
            ("shared half", "chr1", 9_500, long_ref, long_ref[:1_500]),
            ("swapped", "chr1", 9_500, long_ref[0] * 2_500, long_ref),
            ("first base", "chr1", 1, "AC", "C"), ("before first", "chr1", 1, "A", "GA"),
            ("outside", "chr1", 24_000, "A" * 1_500, "A")]
    df = spark.createDataFrame(rows, "id string, chr string, pos long, ref string, alt string")
    got = {r.id: r for r in normalize_alleles(df, tiles).collect()}
    assert {k: r.ref_status for k, r in got.items()} == {
        "deletion": "ok", "shared half": "ok", "swapped": "swapped", "first base": "ok",
        "before first": "ok", "outside": "unchecked"}
    for name, start, length in (("deletion", 9_500, 2_499), ("shared half", 10_999, 1_000)):
        assert (got[name].norm_pos, got[name].norm_ref, got[name].norm_alt) == leftmost_deletion(
            contig, start, length)
    assert (got["first base"].norm_pos, got["first base"].norm_ref, got["first base"].norm_alt) == (1, "AC", "C")
    assert (got["first base"]._pos, got["first base"]._del, got["first base"]._ins) == (0, 1, "")
    assert (got["before first"].norm_pos, got["before first"].norm_ref, got["before first"].norm_alt) == (
        1, "A", "GA")


def test_status_of_long_references(spark, tiles, contig):
    long_ref = contig[9_499:11_999]
    other = "A" * len(long_ref)
    lines = spark.createDataFrame(
        [("m.vcf", i, f"chr1\t9500\t.\t{r}\t{a}\t.\t.\t.") for i, (r, a) in enumerate(
            [(long_ref, "A"), (long_ref.lower(), "A"), (other, long_ref), (other, "A"), ("X" * 1_200, "A")])]
        + [("m.vcf", 9, "chr1\t1\t.\tA\tG\t.\t.\t.")], LINES)
    counts = reference_status(vcf_records(lines), tiles).groupBy("status").count().collect()
    assert {r.status: r["count"] for r in counts} == {"match": 3, "swap": 1, "mismatch": 1, "unknown": 1}


SAMPLES = [("a.vcf", 1, "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tann\tbob"),
           ("a.vcf", 2, "chr1\t5\t.\tA\tG,T\t.\tPASS\t.\tDP:GT\t9:1|2\t9:./."),
           ("a.vcf", 3, "chr1\t5\t.\ta\tg\t.\t.\t.\tGT:DP\t0/0:9\t1/1:9"),
           ("b.vcf", 1, "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tcas"),
           ("b.vcf", 2, "chr1\t5\t.\tA\tT\t.\tLowQual\t.\tGT\t0"),
           ("b.vcf", 3, "chr1\tfive\t.\tA\tT\t.\tLowQual\t.\tGT\t1")]


def test_carriers_and_own_frequencies(spark):
    samples = spark.createDataFrame(SAMPLES, LINES)
    clinical = spark.createDataFrame(
        [("c.vcf", 1, "1\t5\t7\tA\tG\t.\t.\tCLNSIG=Pathogenic"), ("c.vcf", 2, "1\t5\t8\tA\tG\t.\t.\tCLNSIG=Benign"),
         ("c.vcf", 3, "1\t5\t9\tA\tT\t.\t.\tCLNSIG=Pathogenic|other")], LINES)
    got = sorted((r.line_no, r.allele_index, r.sample, r.copies, r.FILTER)
                 for r in pathogenic_carriers(samples, clinical).collect())
    assert got == [(2, 1, "ann", 1, "PASS"), (3, 1, "bob", 2, None)]
    db, rejects = cohort_frequencies(samples)
    # The file a.vcf repeats A>G: each of its samples counts once, with its highest numbers.
    assert {r._ins: (r.AC, r.AN, r.Het, r.Hom) for r in db.collect()} == {"G": (3, 4, 1, 1), "T": (1, 3, 1, 0)}
    assert [(r.file, r.line_no) for r in rejects.collect()] == [("b.vcf", 3)]


def test_files_of_a_contig_hold_separate_ranges(spark, tmp_path):
    db = spark.range(20_000).select(F.lit("1").alias("_seq"), F.col("id").cast("int").alias("_pos"),
                                    F.lit(1).alias("_del"), F.lit("").alias("_ins")).repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_database(db, str(tmp_path / "db"), DatabaseInfo("ranges", genome="hg38"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = read_manifest(str(tmp_path / "db"))["files"]
    spans = []
    for f in files:
        pos = pq.ParquetFile(tmp_path / "db" / f["path"]).read(["_pos"])["_pos"].to_pylist()
        spans.append((min(pos), max(pos)))
    spans.sort()
    assert len(spans) > 1 and all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_annotation_from_databases_of_both_kinds(spark, tmp_path):
    variants = spark.createDataFrame([("1", 5, 1, "G", 0.5), ("1", 5, 1, "T", 0.1)],
                                     "_seq string, _pos int, _del int, _ins string, AF double")
    write_database(variants, str(tmp_path / "v"), DatabaseInfo("v", genome="hg38"))
    scores = spark.createDataFrame([("1", 5, 2.0), ("1", 6, 3.0)], "_seq string, _pos int, score double")
    write_database(scores, str(tmp_path / "p"), DatabaseInfo("p", genome="hg38", kind="POSITION"))
    alleles = spark.createDataFrame([("1", 5, 1, "G"), ("1", 6, 1, "G"), (None, -1, -1, None)],
                                    "_seq string, _pos int, _del int, _ins string")
    got = annotate_many(spark, alleles, [Source("v", str(tmp_path / "v"), "VARIANT", ("AF",), "hg38"),
                                         Source("p", str(tmp_path / "p"), "POSITION", ("score",), "hg38")])
    assert {r._pos: (r.v_AF, r.p_score) for r in got.collect()} == {5: (0.5, 2.0), 6: (None, 3.0), -1: (None, None)}


def test_databases_of_another_assembly_are_an_error(spark):
    alleles = spark.createDataFrame([("1", 5, 1, "G")], "_seq string, _pos int, _del int, _ins string")
    with pytest.raises(MixedAssemblyError):
        annotate_many(spark, alleles, [Source("old", "/nowhere", "VARIANT", ("AF",), "hg19")])


def test_lookup_join_keeps_rows_without_a_key(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, n int")
    db = spark.createDataFrame([("a", "x"), ("c", "y")], "k string, v string")
    assert sorted((r.n, r.v) for r in lookup_join(left, db, ["k"]).collect()) == [(1, "x"), (2, None), (3, None)]


def test_each_vcf_is_read_by_its_own_header(spark):
    lines = spark.createDataFrame(
        [("a.vcf", 1, '##INFO=<ID=X,Number=A,Type=Integer,Description="x">'),
         ("a.vcf", 2, "1\t5\t.\tA\tG\t.\t.\tX=1,2"),
         ("b.vcf", 1, '##INFO=<ID=X,Number=R,Type=Integer,Description="x">'),
         ("b.vcf", 2, "1\t6\t.\tA\tG\t.\t.\tX=1,2")], LINES)
    db, _ = import_vcf(lines, ["X"], keep=[])
    assert {r._pos: r.X for r in db.collect()} == {4: 1, 5: 2}


def test_described_columns(spark, small_tables):
    got = {r.name: r for r in describe_database_columns(spark, small_tables).collect()}
    assert got["_pos"].type == "int32" and got["_pos"].is_key and not got["CLNSIG"].is_key
    assert got["_ins"].description == "Inserted sequence. Upper cased."
    assert got["CLNSIG"].type == "string" and got["CLNSIG"].description


def test_hgvs_names_on_both_strands(spark):
    # Coding base 100 is the first of each exon: at 1000 on +, and at the exon's end, 2049, on -.
    exons = spark.createDataFrame([("P", "1", "+", 1000, 1050, 100), ("M", "2", "-", 2000, 2050, 100)],
                                  "transcript string, _seq string, strand string, start int, end int, coding_start int")
    expected = {
        "P:c.100A>G": ("1", 1001, "A", "G", None), "P:c.149+2T>C": ("1", 1052, "T", "C", None),
        "P:c.100-3a>g": ("1", 998, "A", "G", None), "M:c.100A>G": ("2", 2050, "T", "C", None),
        "M:c.149+2G>T": ("2", 1999, "C", "A", None), "M:c.100-1C>T": ("2", 2051, "G", "A", None),
        "P:c.150A>G": (None, None, "A", "G", "unknown transcript or position outside its exons"),
        "P:c.100del": (None, None, None, None, "not a coding substitution"),
    }
    names = spark.createDataFrame([(x,) for x in expected], "name string")
    found = resolve_hgvs(names, F.col("name"), exons).collect()
    assert {r["name"]: (r["chr"], r["pos"], r["ref"], r["alt"], r["hgvs_reject"]) for r in found} == expected


def test_database_from_a_folder_of_vcf_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for k, opened in enumerate((open, gzip.open)):
        with opened(tmp_path / "in" / f"{k}.vcf{'.gz' * k}", "wt") as out:
            out.write(f"##INFO=<ID=N,Number=1,Type=Integer,Description=\"n\">\n#CHROM\n1\t{k + 5}\tid{k}\tA\tC\t.\t.\tN={k}\n")
    db = vcf_sources.import_vcf_files(spark, str(tmp_path / "in"), str(tmp_path / "db"), fields=["N"])
    assert sorted((r["_pos"], r["ID"], r["N"]) for r in db.collect()) == [(4, "id0", 0), (5, "id1", 1)]
