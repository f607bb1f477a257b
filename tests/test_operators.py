import random

from pyspark.sql import functions as F

from lociform.functions.text import (classify_pathogenicity, clean_allele, list_literal,
                                     locus_position, percent_to_fraction, strip_commas)
from lociform.operators.dedup import first_per_id, keep_best
from lociform.operators.intervals import expand_intervals
from lociform.operators.liftover import lift
from lociform.operators.reference import check_reference, extended_tiles, left_align
from lociform.plans.annotate import annotate_by_region
from lociform.sources.fasta import genome_window_tiles
from lociform.sources.vcf import InfoField, extract_info, split_alleles, vcf_records


def test_expand_intervals_one_row_per_base(spark):
    df = spark.createDataFrame(
        [("f", 1, "1", 10, 13, 0.5), ("f", 2, "1", 20, 20, 0.7), ("f", 3, "1", 30, 25, 0.1),
         ("f", 4, "1", 12, 14, 0.9), ("f", 5, "2", 65530, 65540, 1.0)],
        "file string, line_no long, _seq string, start long, end long, score double")
    out = expand_intervals(df, ["_seq"]).select("_seq", "_pos", "score").collect()
    got = sorted((r._seq, r._pos, r.score) for r in out)
    expected = [("1", 10, 0.5), ("1", 11, 0.5), ("1", 12, 0.5), ("1", 13, 0.9)]
    expected += [("2", p, 1.0) for p in range(65530, 65540)]
    assert got == sorted(expected)


def test_split_alleles_slices_per_allele_lists(spark):
    lines = spark.createDataFrame(
        [("a.vcf", 1, "##x"), ("a.vcf", 2, "1\t5\t.\tA\tG,T\t.\tPASS\tAC=3,4;AN=10;F")],
        "file string, line_no long, line string")
    rows = split_alleles(vcf_records(lines))
    rows = extract_info(rows, [InfoField("AC", "A", "int"), InfoField("AN", "1", "int"),
                               InfoField("F", "0", "boolean"), InfoField("Z", "A", "int")])
    got = sorted((r.ALT, r.AC, r.AN, r.F, r.Z) for r in rows.collect())
    assert got == [("G", 3, 10, True, None), ("T", 4, 10, True, None)]


def test_first_per_id_counts_null_ids_as_one(spark):
    df = spark.createDataFrame(
        [("f", 1, "v1"), ("f", 2, "v2"), ("f", 3, "v1"), ("f", 4, None), ("f", 5, None)],
        "file string, line_no long, ID string")
    got = sorted(r.line_no for r in first_per_id(df, [], "ID", ["file", "line_no"]).collect())
    assert got == [1, 2, 4]


def test_keep_best_prefers_highest_score_nulls_last(spark):
    df = spark.createDataFrame([("k", 10, 1), ("k", 90, 2), ("k", None, 3), ("j", None, 4)],
                               "key string, score int, line_no long")
    got = {r.key: r.line_no for r in keep_best(df, ["key"], "score", ["line_no"]).collect()}
    assert got == {"k": 2, "j": 4}


def test_text_cleaners(spark):
    df = spark.createDataFrame([("a,_b,_c", "chrM:73", '["A","G","T"]', ":", "2.5", "0.9")],
                               "s string, locus string, alleles string, alt string, f string, p string")
    r = df.select(strip_commas(F.col("s")).alias("s"), locus_position(F.col("locus")).alias("pos"),
                  list_literal(F.col("alleles")).alias("al"), clean_allele(F.col("alt")).alias("alt"),
                  percent_to_fraction(F.col("f")).alias("frac"),
                  classify_pathogenicity(F.col("p")).alias("label")).first()
    assert (r.s, r.pos, r.al[0], r.al[1], r.alt, r.frac, r.label) == (
        "a_b_c", 73, "A", "G", "", 0.025, "Disease-causing")
    single = spark.createDataFrame([("['A','C']",)], "a string").select(list_literal(F.col("a"))).first()[0]
    assert single == ["A", "C"]


def _tiles(spark, genome: dict[str, str], tile: int = 10_000):
    rows = [(seq, t, bases[t * tile:(t + 1) * tile], len(bases))
            for seq, bases in genome.items() for t in range((len(bases) + tile - 1) // tile)]
    return spark.createDataFrame(rows, "_seq string, tile int, bases string, contig_length long")


def _leftmost(genome: str, pos0: int, ref: str, alt: str):
    """Brute force: the smallest 0-based start giving the same edited sequence."""
    edited = genome[:pos0] + alt + genome[pos0 + len(ref):]
    best = None
    for p in range(0, pos0 + 1):
        for rl in range(0, len(ref) + 2):
            for al_src in {alt, ref}:
                pass
    # Equivalent indels have the same length change; search by that.
    d = len(alt) - len(ref)
    for p in range(1, pos0 + 1):
        if d < 0:
            cand = genome[:p] + genome[p - d:]
            if cand == edited:
                return p
        elif d > 0:
            ins = edited[p:p + d]
            if genome[:p] + ins + genome[p:] == edited:
                return p
    return best


def test_left_align_matches_brute_force(spark):
    rnd = random.Random(7)
    # A made-up genome with repeats, for the test only.
    genome = "".join(rnd.choice("ACGT") for _ in range(400))
    genome = genome[:100] + "CACACACACA" + genome[110:200] + "TTTTTT" + genome[206:]
    rows = []
    for i in range(300):
        p = rnd.randrange(5, 380)
        if rnd.random() < 0.5:
            n = rnd.randrange(1, 4)
            ref, alt = genome[p - 1:p + n], genome[p - 1]
        else:
            n = rnd.randrange(1, 4)
            ins = genome[p:p + n] if rnd.random() < 0.7 else "".join(rnd.choice("ACGT") for _ in range(n))
            ref, alt = genome[p - 1], genome[p - 1] + ins
        rows.append((i, "1", p, ref, alt))
    df = spark.createDataFrame(rows, "i int, _nseq string, pos long, ref string, alt string")
    ext = extended_tiles(_tiles(spark, {"1": genome}))
    out = left_align(check_reference(df, ext, "_nseq", "pos", "ref", "alt"), "_nseq", "pos", "ref", "alt")
    for r in out.collect():
        i, _, p, ref, alt = rows[r.i]
        assert r.ref_status == "ok"
        want = _leftmost(genome, p, ref[1:], alt[1:])
        assert r.norm_pos == want, (rows[r.i], r)
        edited = genome[:p - 1] + alt + genome[p - 1 + len(ref):]
        np = r.norm_pos - 1
        assert genome[:np] + r.norm_alt + genome[np + len(r.norm_ref):] == edited
        assert len(r.norm_ref) == 1 or len(r.norm_alt) == 1


def test_check_reference_statuses(spark):
    genome = "GCAAATGCA"
    ext = extended_tiles(_tiles(spark, {"1": genome}))
    df = spark.createDataFrame(
        [(1, "1", 2, "C", "G"), (2, "1", 2, "G", "C"), (3, "1", 2, "T", "G"),
         (4, "7", 2, "C", "G"), (5, "1", 9, "AT", "A"), (6, "1", 2, "N", "G")],
        "i int, s string, pos long, ref string, alt string")
    got = {r.i: (r.ref_status, r.ref, r.alt) for r in
           check_reference(df, ext, "s", "pos", "ref", "alt").collect()}
    assert got == {1: ("ok", "C", "G"), 2: ("swapped", "C", "G"), 3: ("fixed", "C", "G"),
                   4: ("unchecked", "C", "G"), 5: ("unchecked", "AT", "A"),
                   6: ("unchecked", "N", "G")}
    # The left-alignment example: AA>A at position 4 of GCAAAT moves to CA>C at 2.
    df2 = spark.createDataFrame([(1, "1", 4, "AA", "A")], "i int, s string, pos long, ref string, alt string")
    r = left_align(check_reference(df2, ext, "s", "pos", "ref", "alt"), "s", "pos", "ref", "alt").first()
    assert (r.norm_pos, r.norm_ref, r.norm_alt) == (2, "CA", "C")


def test_liftover_follows_block_definition(spark):
    blocks = spark.createDataFrame(
        [(0, "chr1", 100, 200, "chr1", 1000, "+"), (1, "chr1", 300, 400, "chr2", 5000, "-")],
        "block_id long, src_seq string, src_start int, src_end int, dst_seq string, dst_start int, strand string")
    recs = spark.createDataFrame(
        [(1, "1", 101, "A", "G"), (2, "chr1", 301, "AC", "A"), (3, "1", 250, "A", "T"),
         (4, "1", 200, "AC", "A"), (5, "MT", 5, "A", "C")],
        "i int, chr string, pos long, ref string, alt string")
    from lociform.functions.contig import normalize_contig
    out = lift(recs, blocks, normalize_contig(F.col("chr")), F.col("pos"), F.col("ref"), F.col("alt"))
    got = {r.i: (r.lift_status, r.lifted_chr, r.lifted_pos, r.lifted_ref, r.lifted_alt)
           for r in out.collect()}
    assert got[1] == ("lifted", "chr1", 1001, "A", "G")
    # a = 300, r = 2 on '-': a' = 5000 + (400 - 300 - 2) = 5098.
    assert got[2] == ("lifted", "chr2", 5099, "GT", "T")
    assert got[3][0] == "unmapped" and got[5][0] == "unmapped"
    assert got[4][0] == "spanning" and got[4][1] is None


def test_region_join_equals_naive_overlap(spark):
    rnd = random.Random(3)
    alleles = [(i, "1", rnd.randrange(0, 300000), rnd.choice([-1, 0, 1, 3, 200_000]), "") for i in range(400)]
    alleles += [(999, None, -1, -1, None), (1000, "1", 2_000_000, 150_000, ""), *alleles[:20]]
    regions = [(j, "1", s, s + rnd.randrange(1, 90000)) for j, s in
               ((j, rnd.randrange(0, 300000)) for j in range(60))]
    regions += [(100 + j, "1", s, s - j) for j, s in enumerate([1000, 150_000, 65_536])]  # hold no base
    a = spark.createDataFrame(alleles, "aid int, _seq string, _pos int, _del int, _ins string")
    r = spark.createDataFrame(regions, "exon_id long, _seq string, _start int, _end int")
    got = sorted(((x.aid, x.exon_id) for x in annotate_by_region(a, r, ["exon_id"]).collect()), key=str)
    want = []
    for aid, seq, pos, d, _ in alleles:
        hits = [j for j, s2, st, en in regions
                if seq == s2 and st < en and pos < en and st < pos + max(d, 1)]
        want += [(aid, j) for j in hits] or [(aid, None)]
    assert got == sorted(want, key=str)


def test_genome_tiles_and_windows_from_fasta_lines(spark):
    from lociform.operators.reference import extended_tiles_from_lines
    from lociform.sources.fasta import genome_tiles
    rnd = random.Random(11)
    seqs = {"chr1": "".join(rnd.choice("ACGTacgtN") for _ in range(25_013)),
            "chrMT": "".join(rnd.choice("ACGT") for _ in range(9_999))}
    rows, n = [], 0
    for name, bases in seqs.items():
        n += 1
        rows.append(("g.fa", n, f">{name} made-up contig"))
        for i in range(0, len(bases), 61):
            n += 1
            rows.append(("g.fa", n, bases[i:i + 61]))
    lines = spark.createDataFrame(rows, "file string, line_no long, line string")
    tiles = {(r._seq, r.tile): (r.bases, r.contig_length) for r in genome_tiles(lines).collect()}
    want = {("1", t): (seqs["chr1"].upper()[t * 10_000:(t + 1) * 10_000], 25_013) for t in range(3)}
    want[("M", 0)] = (seqs["chrMT"], 9_999)
    assert tiles == want
    ext = {(r.g_seq, r.g_tile): (r.g_start, r.g_bases) for r in extended_tiles_from_lines(lines, 1000).collect()}
    up = seqs["chr1"].upper()
    assert ext[("1", 1)] == (9_000, up[9_000:21_000])
    assert ext[("1", 0)] == (0, up[0:11_000])
    assert ext[("1", 2)] == (19_000, up[19_000:])


def test_column_operators(spark):
    from lociform.operators.columns import (apply_column_spec, drop_incomplete, drop_placeholder_rows,
                                            drop_scaffolds, narrow_floats, project_columns,
                                            rename_columns, select_ordinals, split_assemblies)
    df = spark.createDataFrame([("1", "5", "A", "G", 0.25, "x")],
                               "`#chr` string, pos string, ref string, alt string, s double, junk string")
    assert rename_columns(df, {"#chr": "chr", "nope": "z"}).columns[0] == "chr"
    assert project_columns(df, drop=["junk"], first=["s"]).columns == ["s", "#chr", "pos", "ref", "alt"]
    assert select_ordinals(df, [1, (3, 4)]).columns == ["#chr", "ref", "alt"]
    typed = apply_column_spec(df, ["#chr/chr:TEXT", "pos:int32"], exclude=["junk"])
    assert typed.dtypes[:2] == [("chr", "string"), ("pos", "int")] and "junk" not in typed.columns
    assert dict(narrow_floats(df).dtypes)["s"] == "float"
    rows = spark.createDataFrame([("1", ".", "A"), ("1", "5", "A"), ("NT_1.1", "5", None)],
                                 "chr string, pos string, ref string")
    assert drop_placeholder_rows(rows, ["pos"]).count() == 2
    assert drop_incomplete(rows, ["ref"]).count() == 2
    assert drop_scaffolds(rows).count() == 2
    both = spark.createDataFrame([("1", 10, "1", None, 0.5), ("2", 20, "2", 25, None)],
                                 "chr string, pos int, hg38_chr string, hg38_pos int, score double")
    split = split_assemblies(both, {"hg19": ("chr", "pos"), "hg38": ("hg38_chr", "hg38_pos")},
                             ["score"], required=["score"])
    assert sorted((r.genome, r.chr, r.pos) for r in split.collect()) == [("hg19", "1", 10)]


def test_delimited_readers(spark):
    from lociform.sources.delimited import read_after_preamble, read_delimited, read_headerless
    lines = spark.createDataFrame(
        [("a.tsv", 1, "chr\tpos\tscore"), ("a.tsv", 2, "1\t5\t."), ("b.tsv", 1, "pos\tchr\tscore"),
         ("b.tsv", 2, "7\tX\t0.5"), ("c.txt", 1, "# comment"), ("c.txt", 2, "2\t9\t1.5")],
        "file string, line_no long, line string")
    got = sorted(tuple(r) for r in read_delimited(
        lines.filter("file != 'c.txt'"), schema={"pos": "int", "score": "double"}).collect())
    assert got == [("a.tsv", 2, "1", 5, None), ("b.tsv", 2, "X", 7, 0.5)]
    h = read_headerless(lines.filter("file = 'c.txt'"), ["chr", "pos", "score"], schema={"pos": "int"})
    assert [tuple(r) for r in h.collect()] == [("c.txt", 2, "2", 9, "1.5")]
    p = read_after_preamble(lines.filter("file = 'a.tsv'"), 1, ["chr", "pos", "score"])
    assert [tuple(r) for r in p.collect()] == [("a.tsv", 2, "1", "5", ".")]


def test_left_align_continues_through_long_repeats(spark):
    from lociform.plans.genome import normalize_alleles
    rnd = random.Random(5)
    # A made-up genome with a 3,000-base CA repeat, for the test only.
    left = "".join(rnd.choice("ACGT") for _ in range(9_500)) + "G"
    genome = left + "CA" * 1500 + "T" + "".join(rnd.choice("ACGT") for _ in range(500))
    end = len(left) + 3000  # 0-based position just after the repeat
    rows = spark.createDataFrame(
        [("f", 1, 1, "1", end - 2, genome[end - 3:end], genome[end - 3])],
        "file string, line_no long, allele_index int, chr string, pos long, ref string, alt string")
    ext = extended_tiles(_tiles(spark, {"1": genome}))
    r = normalize_alleles(rows, ext).first()
    # Deleting one CA unit anywhere in the repeat gives the same sequence; leftmost is its start.
    assert (r.norm_pos, r.norm_ref, r.norm_alt) == (len(left), "GCA", "G")
    assert (r._pos, r._del, r._ins) == (len(left), 2, "")


def test_genome_tiles_find_the_place_of_each_line_once(spark):
    lines = spark.createDataFrame([("g.fa", 1, ">chr1"), ("g.fa", 2, "ACGT"), ("g.fa", 3, "TTA")],
                                  "file string, line_no long, line string")
    tiles = genome_window_tiles(lines, 4, 1)
    # Places are found with window functions, whose result is read from storage here.
    assert "Window" not in tiles._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, tiles.collect())) == [("1", 0, 0, "ACGTT", 7), ("1", 1, 3, "TTTA", 7)]
