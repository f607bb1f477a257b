"""VCF files written from annotations and databases."""

import random

from pyspark.sql import functions as F

from lociform.functions.keys import KEY_COLUMNS
from lociform.plans import vcf_export, vcf_sources
from lociform.sinks.export import export_vcf

LINES = "file string, line_no long, line string"


def test_annotations_are_added_to_info_per_allele(spark):
    head = ["##fileformat=VCFv4.2", "#CHROM\tPOS"]
    data = ["1\t5\t.\tA\tC,G\t.\t.\tDP=3\tGT\t0/1", "1\t6\t.\tA\tC\t.\t.\t.", "1\t7\t.\tA", "1\t8\t.\tA\tC\t.\t.\tX"]
    lines = spark.createDataFrame([("f", k + 1, line) for k, line in enumerate(head + data)], LINES)
    annotated = spark.createDataFrame(
        [("f", 3, 2, "a b;c=d,e", None, None, None, 7, None), ("f", 3, 1, None, 0.5, None, None, 8, None),
         ("f", 4, 1, "x", None, None, None, None, None), ("f", 5, 1, "x", None, None, None, None, None),
         ("f", 6, 1, None, None, None, None, None, None)],
        "file string, line_no long, allele_index int, clinical_CLNSIG string, popv4_exomes_AF float, "
        "popv4_genomes_AF float, whole_genome_phred float, snp_rs long, phylop_score double")
    rows = vcf_export.annotated_lines(lines, annotated).orderBy("output_no").collect()
    assert [r["line_no"] for r in rows] == [1, *[None] * 6, 2, 3, 4, 5, 6]
    assert rows[1]["line"].startswith("##INFO=<ID=clinical_CLNSIG,Number=A,Type=String,")
    assert [r["line"] for r in rows[8:]] == [
        "1\t5\t.\tA\tC,G\t.\t.\tDP=3;clinical_CLNSIG=.,a%20b%3Bc%3Dd%2Ce;popv4_exomes_AF=0.5,.;snp_rs=8,7\tGT\t0/1",
        "1\t6\t.\tA\tC\t.\t.\tclinical_CLNSIG=x", data[2], data[3]]


def test_variants_get_ref_and_alt_back(spark, tmp_path):
    rng = random.Random(4)
    genome = "".join(rng.choice("ACGT") for _ in range(25_000))
    fasta = spark.createDataFrame([("g", 1, ">chr2 x"), *[("g", 2 + k, genome[k * 50:k * 50 + 50]) for k in range(500)],
                                   ("g", 600, ">chrM"), ("g", 601, "ACGTN")], LINES)
    keys = [("2", rng.randrange(1, 24_000), rng.choice([0, 1, 3, 950, 999, 1000, 1001, 12_000]), ins)
            for ins in ["", "A", "GATTACA"] * 40]
    keys = [k for k in keys if k[1] + k[2] <= 25_000]
    made = {("2", 0, 2, ""): (1, genome[:3], genome[2]), ("2", 0, 2, "T"): (1, genome[:2], "T"),
            ("2", 0, 0, "GG"): (1, genome[0], "GG" + genome[0]), ("2", 25_000, 0, "A"): (25_000, genome[-1], genome[-1] + "A"),
            ("M", 0, 5, "C"): (1, "ACGTN", "C")}
    bad = [("M", 0, 5, ""), ("M", 3, 3, ""), ("M", 6, 0, "A"), ("7", 5, 1, "A"), ("2", -1, 0, "A"), ("2", 24_999, 5000, "")]
    rows = vcf_export.with_ref_and_alt(spark.createDataFrame([*keys, *made, *bad],
                                                             "_seq string, _pos int, _del int, _ins string"), fasta)
    found = {tuple(r[c] for c in KEY_COLUMNS): r for r in rows.collect()}
    assert {k for k, r in found.items() if r["reason"]} == set(bad)
    for key, want in made.items():
        assert tuple(found[key][c] for c in ("pos", "ref", "alt")) == want
    for key in keys:
        r = found[key]
        assert r["ref"] == genome[r["pos"] - 1:r["pos"] - 1 + len(r["ref"])] and r["alt"]
        assert genome[:key[1]] + key[3] + genome[key[1] + key[2]:] == (
            genome[:r["pos"] - 1] + r["alt"] + genome[r["pos"] - 1 + len(r["ref"]):])
    contigs = vcf_export.genome_contigs(fasta)
    assert contigs == [("chr2", 25_000), ("chrM", 5)]
    export_vcf(rows.filter("reason IS NULL").withColumn("info", F.lit("X=1")), contigs, ["##INFO=<ID=X>"], str(tmp_path))
    text = (tmp_path / "records.vcf").read_text().splitlines()
    assert text[:5] == ["##fileformat=VCFv4.2", "##contig=<ID=chr2,length=25000>", "##contig=<ID=chrM,length=5>",
                        "##INFO=<ID=X>", "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO"]
    places = [(line.split("\t")[0], int(line.split("\t")[1])) for line in text[5:]]
    assert places == sorted(places) and len(places) == len(keys) + len(made)


def test_rejects_are_those_of_the_present_input(spark, tmp_path):
    def build(lines, **options):
        spark.createDataFrame([("popv4_exomes_chr1_0.vcf", k + 1, line) for k, line in enumerate(lines)], LINES).write.mode(
            "overwrite").parquet(f"{tmp_path}/freq_vcf.parquet")
        db = vcf_sources.build_popv4_db(spark, str(tmp_path), f"{tmp_path}/out", **options)
        rejects = spark.read.parquet(f"{tmp_path}/out/rejects").collect()
        return [r["_pos"] for r in db.collect()], [r["line"] for r in rejects]
    good = "chr1\t{}\t.\tA\tC\t.\tPASS\tAF=0.1"
    assert build([good.format(5), "first bad line"]) == ([4], ["first bad line"])
    assert build([good.format(9), "second bad line"], overwrite=True) == ([8], ["second bad line"])
