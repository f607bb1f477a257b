"""Genomic and coding HGVS names become the keys of the alleles that they describe."""

from lociform.functions.keys import KEY_COLUMNS
from lociform.plans.names import resolve_names


def test_names_of_all_forms(spark):
    #          0         10        20        30
    genome = "ACGTTTTGCAGGCATCATCATGACCTAGGACTGA"
    fasta = spark.createDataFrame([("g", 1, ">chr1"), ("g", 2, genome), ("g", 3, ">chrM"), ("g", 4, "ACGT")],
                                  "file string, line_no long, line string")
    exons = spark.createDataFrame([("P", "1", "+", 8, 14, 1), ("P", "1", "+", 20, 30, 7), ("N", "1", "-", 8, 20, 1)],
                                  "transcript string, _seq string, strand string, start int, end int, coding_start int")
    resolved = {
        "NC_000001.10:g.3G>A": ("1", 2, 1, "A"), "chr1:g.3g>a": ("1", 2, 1, "A"), "1:g.8GC>TA": ("1", 7, 2, "TA"),
        "MT:g.1A>C": ("M", 0, 1, "C"), "NC_012920.1:g.2del": ("M", 1, 1, ""), "1:g.1del": ("1", 0, 1, ""),
        "1:g.7del": ("1", 3, 1, ""), "1:g.4del": ("1", 3, 1, ""), "1:g.4_5del": ("1", 3, 2, ""),  # one of four T
        "1:g.6dup": ("1", 3, 0, "T"), "1:g.7_8insT": ("1", 3, 0, "T"), "1:g.3_4insT": ("1", 3, 0, "T"),
        "1:g.19_21delinsG": ("1", 18, 3, "G"), "1:g.8_9delinsTT": ("1", 7, 2, "TT"),
        "P:c.1C>T": ("1", 8, 1, "T"), "P:c.6+2T>G": None, "P:c.7G>A": None, "P:c.7-1A>T": ("1", 19, 1, "T"),
        "N:c.1A>C": None, "N:c.12G>C": ("1", 8, 1, "G"), "N:c.11_12del": ("1", 8, 2, "")}
    status = {"1:g.3C>A": "mismatch", "1:g.3G>G": "unresolved", "1:g.0del": "unresolved", "1:g.99del": "unresolved",
              "1:g.5_4del": "unresolved", "1:g.3_5insA": "unresolved", "7:g.3G>A": "unresolved", "Q:c.1C>T": "unresolved",
              "1:g.3+1G>A": "unresolved", "1:g.3=": "unresolved", "P:c.99del": "unresolved", "1:g.3delinsG": "unresolved",
              "NT_1.1:g.3G>A": "unresolved", "1:g.3_4G>A": "unresolved"}
    names = spark.createDataFrame([(n,) for n in [*resolved, *status, *resolved]], "name string")
    found = {r["name"]: r for r in resolve_names(names, exons, fasta).collect()}
    assert {n: found[n]["status"] for n in status} == status and len(found) == len(resolved) + len(status)
    assert all(found[n][c] is None for n in status for c in KEY_COLUMNS)
    for name, key in resolved.items():
        if key:
            assert (name, *(found[name][c] for c in KEY_COLUMNS)) == (name, *key)
    # The others depend on the base that the genome has at the place that the exon table gives.
    for name, at, base in (("P:c.6+2T>G", 15, "T"), ("P:c.7G>A", 20, "G"), ("N:c.1A>C", 19, "A")):
        there = genome[at] if name[0] == "P" else genome[at].translate(str.maketrans("ACGT", "TGCA"))
        assert found[name]["status"] == ("resolved" if there == base else "mismatch")
