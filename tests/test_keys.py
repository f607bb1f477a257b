from pyspark.sql import functions as F

from lociform.functions.contig import accession_to_contig, normalize_contig
from lociform.functions.keys import KEY_COLUMNS, with_variant_key

# (chr, pos, ref, alt) -> (_seq, _pos, _del, _ins); examples from the key definition.
VECTORS = [
    ("chr1", 100, "A", "G", ("1", 99, 1, "G")),
    ("1", 100, "A", "ATG", ("1", 100, 0, "TG")),
    ("chrX", 100, "ATG", "A", ("X", 100, 2, "")),
    ("2", 100, "GACT", "GTCT", ("2", 100, 1, "T")),
    ("2", 100, "AT", "GT", ("2", 99, 1, "G")),
    ("3", 100, "CA", "C", ("3", 100, 1, "")),
    ("3", 100, "CAA", "CA", ("3", 101, 1, "")),
    ("4", 100, "AC", "AC", ("4", 101, 0, "")),
    ("chrMT", 10, "T", None, ("M", 9, 1, "")),
    ("MT", 10, None, "T", ("M", 9, 0, "T")),
    ("5", 100, "A", "a", ("5", 99, 1, "a")),
    ("5", 0, "A", "G", ("5", -1, 1, "G")),
    ("5", -1, "A", "G", (None, -1, -1, None)),
    (None, 100, "A", "G", (None, -1, -1, None)),
    ("", 100, "A", "G", (None, -1, -1, None)),
    ("5", None, "A", "G", (None, -1, -1, None)),
    ("6", 100, "A", "A", ("6", 100, 0, "")),
    ("6", 100, "", "", ("6", 99, 0, "")),
]


def test_variant_key_vectors(spark):
    rows = [(i, c, p, r, a) for i, (c, p, r, a, _) in enumerate(VECTORS)]
    df = spark.createDataFrame(rows, "i int, chr string, pos long, ref string, alt string")
    got = {r.i: tuple(r[c] for c in KEY_COLUMNS)
           for r in with_variant_key(df).collect()}
    for i, v in enumerate(VECTORS):
        assert got[i] == v[4], (v, got[i])


def _model_key(pos, ref, alt):
    p = 0
    while p < min(len(ref), len(alt)) and ref[p] == alt[p]:
        p += 1
    r, a = ref[p:], alt[p:]
    s = 0
    while s < min(len(r), len(a)) and r[-1 - s] == a[-1 - s]:
        s += 1
    return pos - 1 + p, len(r) - s, a[: len(a) - s]


def test_variant_key_matches_model_on_all_short_pairs(spark):
    import itertools
    alleles = [""] + ["".join(t) for n in range(1, 4) for t in itertools.product("AC", repeat=n)]
    rows = [(i, r, a) for i, (r, a) in enumerate(itertools.product(alleles, alleles))]
    df = spark.createDataFrame(rows, "i int, ref string, alt string").withColumn(
        "chr", F.lit("1")).withColumn("pos", F.lit(50))
    got = {r.i: (r._pos, r._del, r._ins) for r in with_variant_key(df).collect()}
    for i, r, a in rows:
        assert got[i] == _model_key(50, r, a), (r, a)


def test_contig_functions(spark):
    df = spark.createDataFrame(
        [("NC_000001.11",), ("NC_000010.11",), ("NC_000023.11",), ("NC_000024.10",),
         ("NC_012920.1",), ("NT_187661.1",)], "c string")
    got = [r[0] for r in df.select(accession_to_contig(F.col("c"))).collect()]
    assert got == ["1", "10", "X", "Y", "M", None]
    df2 = spark.createDataFrame([("chr1",), ("chrMT",), ("hs37d5",), ("MT",), ("chrM",)], "c string")
    assert [r[0] for r in df2.select(normalize_contig(F.col("c"))).collect()] == [
        "1", "M", "hs37d5", "M", "M"]
