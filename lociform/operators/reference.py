"""Genome lookups: REF checks and left alignment against genome tiles.

Records are joined to *extended* tiles: each tile carries ``flank`` extra bases
of its neighbours on both sides, so any window of up to ``flank`` bases around
a position is read from a single tile with one equi-join on ``(_seq, tile)``.
The genome table has a fixed size (it does not grow with the records), and a
hot region is split by adaptive skew-join handling like any other key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lociform.functions.keys import common_prefix_length, let
from lociform.sources.fasta import DEFAULT_TILE

DEFAULT_FLANK = 1000


def extended_tiles_from_lines(lines: DataFrame, flank: int = DEFAULT_FLANK) -> DataFrame:
    """Extended tiles straight from FASTA lines (one aggregation, no neighbour joins)."""
    from lociform.sources.fasta import genome_window_tiles
    return genome_window_tiles(lines, DEFAULT_TILE, flank).select(
        F.col("_seq").alias("g_seq"), F.col("tile").alias("g_tile"),
        F.col("start").alias("g_start"), F.col("bases").alias("g_bases"),
        F.col("contig_length").alias("g_len"))


def extended_tiles(tiles: DataFrame, flank: int = DEFAULT_FLANK) -> DataFrame:
    """``_seq, tile, g_start, g_bases, contig_length``: tile bases plus ``flank`` on each side."""
    t = tiles.select("_seq", "tile", "bases", "contig_length")
    prev = tiles.select("_seq", (F.col("tile") + 1).alias("tile"),
                        F.substring("bases", -flank, flank).alias("_prev"))
    nxt = tiles.select("_seq", (F.col("tile") - 1).alias("tile"),
                       F.substring("bases", 1, flank).alias("_next"))
    return (t.join(prev, ["_seq", "tile"], "left").join(nxt, ["_seq", "tile"], "left")
            .select(F.col("_seq").alias("g_seq"), F.col("tile").alias("g_tile"),
                    (F.col("tile").cast("long") * DEFAULT_TILE
                     - F.length(F.coalesce("_prev", F.lit("")))).alias("g_start"),
                    F.concat(F.coalesce("_prev", F.lit("")), "bases",
                             F.coalesce("_next", F.lit(""))).alias("g_bases"),
                    F.col("contig_length").alias("g_len")))


def join_tiles(df: DataFrame, ext: DataFrame, seq: Column, anchor: Column,
               tile: int = DEFAULT_TILE) -> DataFrame:
    """Attach the extended tile holding 0-based ``anchor`` on contig ``seq`` (left join)."""
    keyed = df.withColumn("_jseq", seq).withColumn(
        "_jtile", F.floor(anchor / tile).cast("int"))
    return (keyed.join(ext, (F.col("_jseq") == F.col("g_seq")) & (F.col("_jtile") == F.col("g_tile")),
                       "left")
            .drop("_jseq", "_jtile", "g_seq", "g_tile"))


def window(start: Column, length: Column) -> Column:
    """Genome bases ``[start, start + length)`` from an attached extended tile, or null."""
    off = start - F.col("g_start")
    inside = (start >= F.col("g_start")) & (off + length <= F.length("g_bases")) & (length >= 0)
    return F.when(inside, F.substring(F.col("g_bases"), (off + 1).cast("int"), length.cast("int")))


def ref_status(ref: Column, alt: Column, g: Column, known: Column) -> Column:
    """``ok``, ``swapped``, ``fixed`` or ``unchecked`` for upper-case alleles and genome ``g``."""
    acgt = ref.rlike("^[ACGT]*$") & alt.rlike("^[ACGT]*$")
    return (F.when(~known | g.isNull() | ~acgt, F.lit("unchecked"))
            .when(ref == g, F.lit("ok"))
            .when(alt == g, F.lit("swapped"))
            .otherwise(F.lit("fixed")))


def check_reference(df: DataFrame, ext: DataFrame, seq: str, pos: str, ref: str, alt: str,
                    status: str = "ref_status") -> DataFrame:
    """Compare REF with the genome and repair it; adds ``status`` and keeps the tile attached.

    ``ok``: REF equals the genome.  ``swapped``: ALT does, so the two swap.
    ``fixed``: neither does, REF becomes the genome.  ``unchecked``: unknown
    contig, a range outside it, or an allele that is not A/C/G/T only; alleles
    are then left as they are.  Alleles are upper-cased.
    """
    r, a = F.upper(F.coalesce(F.col(ref), F.lit(""))), F.upper(F.coalesce(F.col(alt), F.lit("")))
    start = F.col(pos).cast("long") - 1
    out = join_tiles(df, ext, F.col(seq), F.greatest(start, F.lit(0)))
    known = (F.col("g_len").isNotNull() & (start >= 0)
             & (start + F.length(r) <= F.col("g_len")))
    return _repaired(out, r, a, window(start, F.length(r)), known, ref, alt, status)


def _repaired(df: DataFrame, r: Column, a: Column, g: Column, known: Column, ref: str, alt: str,
              status: str) -> DataFrame:
    """Add ``status`` of the alleles ``r, a`` against the genome ``g`` and replace ``ref, alt`` by it."""
    out = df.withColumn(status, ref_status(r, a, g, known)).withColumn("_g", g)
    st = F.col(status)
    # Both alleles are replaced in one projection, so each reads the original values.
    return (out.withColumns({ref: F.when(st == "swapped", a).when(st == "fixed", F.col("_g"))
                             .otherwise(r),
                             alt: F.when(st == "swapped", r).otherwise(a)})
            .drop("_g"))


def genome_bases(df: DataFrame, ext: DataFrame, seq: Column, start: Column, length: Column,
                 tile: int = DEFAULT_TILE) -> DataFrame:
    """Add ``_bases``, the genome at ``[start, start + length)`` for ranges of any length.

    For ranges that one extended tile does not hold: each distinct range is put together from its
    tiles. Null where the range leaves the contig or the contig is unknown.
    """
    ranged = df.withColumns({"_rseq": seq, "_rstart": start.cast("long"), "_rlen": length.cast("long")})
    end = F.col("_rstart") + F.col("_rlen")
    pieces = ranged.select("_rseq", "_rstart", "_rlen").dropna().distinct().filter("_rlen > 0").withColumn(
        "_piece", F.explode(F.sequence(F.floor(F.col("_rstart") / tile), F.floor((end - 1) / tile))))
    first = F.greatest(F.col("_rstart"), F.col("_piece") * tile)
    last = F.least(end, (F.col("_piece") + 1) * tile)
    found = (pieces.join(ext, (F.col("_rseq") == F.col("g_seq")) & (F.col("_piece") == F.col("g_tile")))
             .withColumn("_part", F.substring("g_bases", (first - F.col("g_start") + 1).cast("int"),
                                              (last - first).cast("int")))
             .groupBy("_rseq", "_rstart", "_rlen")
             .agg(F.array_sort(F.collect_list(F.struct("_piece", "_part"))).alias("_parts"))
             .withColumn("_bases", F.array_join(F.col("_parts._part"), ""))
             .filter(F.length("_bases") == F.col("_rlen")).drop("_parts"))
    return ranged.join(found, ["_rseq", "_rstart", "_rlen"], "left").drop("_rseq", "_rstart", "_rlen")


def align_long_references(df: DataFrame, ext: DataFrame, seq: str, pos: str, ref: str, alt: str,
                          status: str = "ref_status") -> DataFrame:
    """``check_reference`` and ``left_align`` for alleles whose REF reaches beyond an extended tile.

    Shared leading bases but one are cut off first, so that the tile at the first change serves.
    """
    looked_up = genome_bases(df, ext, F.col(seq), F.col(pos) - 1, F.length(ref))
    checked = _repaired(looked_up, F.col(ref), F.col(alt), F.col("_bases"), F.lit(True), ref, alt,
                        status).drop("_bases")
    shared = F.when(F.col(ref) == F.col(alt), 0).otherwise(
        F.greatest(common_prefix_length(F.col(ref), F.col(alt)) - 1, F.lit(0)))
    cut = checked.withColumn("_cut", F.when(F.col(status) == "unchecked", 0).otherwise(shared))
    cut = cut.withColumns({pos: F.col(pos) + F.col("_cut"),
                           ref: F.substring(F.col(ref), F.col("_cut") + 1, F.lit(1 << 30)),
                           alt: F.substring(F.col(alt), F.col("_cut") + 1, F.lit(1 << 30))}).drop("_cut")
    tiled = join_tiles(cut, ext, F.col(seq), F.greatest(F.col(pos) - 1, F.lit(0)))
    return left_align(tiled, seq, pos, ref, alt)


def _leading_matches(u: Column, n: Column, m: Column, limit: Column, flank: int) -> Column:
    """How many steps j = 1..limit in a row have ``u[n-m-j+1] == u[n-j+1]`` (1-based).

    That is the longest common suffix of ``u`` with and without its last ``m`` characters. Halving steps
    find it with about ten comparisons for a flank of 1,000.
    """
    def longer(k, step):
        same = F.substring(u, (n - m - k - step + 1).cast("int"), step) == F.substring(
            u, (n - k - step + 1).cast("int"), step)
        return F.when((k + step <= limit) & same, k + step).otherwise(k)
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(flank.bit_length()))])
    return F.aggregate(steps, F.lit(0), longer)


def left_aligned(ref: Column, alt: Column, pos: Column, status: Column,
                 flank: int = DEFAULT_FLANK) -> Column:
    """``struct<norm_pos, norm_ref, norm_alt, norm_exhausted>`` for one allele.

    Needs the record's extended tile attached (``g_start, g_bases``).  Shifting
    an indel of sequence X one base left is valid when the base before it
    equals X's last base; repeated, that is a periodicity test on the left
    flank followed by X.  Every intermediate is bound
    once with ``let``.
    """

    def trimmed(v):
        r, a = v["r"], v["a"]
        p = common_prefix_length(r, a)
        r1, a1 = F.substring(r, p + 1, 1 << 30), F.substring(a, p + 1, 1 << 30)
        return let(F.struct(v["r"].alias("r"), v["a"].alias("a"), v["q"].alias("q"),
                            v["st"].alias("st"), r1.alias("r1"), a1.alias("a1"),
                            (v["q"] - 1 + p).alias("at")), suffix)

    def suffix(w):
        s = common_prefix_length(F.reverse(w["r1"]), F.reverse(w["a1"]))
        xd = F.substring(w["r1"], 1, F.length(w["r1"]) - s)
        xi = F.substring(w["a1"], 1, F.length(w["a1"]) - s)
        after = F.coalesce(F.when(s > 0, F.substring(w["r1"], F.length(xd) + 1, 1)),
                           window(w["at"] + F.length(xd), F.lit(1)), F.lit(""))
        return let(F.struct(w["r"].alias("r"), w["a"].alias("a"), w["q"].alias("q"),
                            w["st"].alias("st"), w["at"].alias("at"), xd.alias("xd"),
                            xi.alias("xi"), after.alias("after")), flanked)

    def flanked(x):
        is_del = (F.length(x["xd"]) > 0) & (F.length(x["xi"]) == 0)
        is_ins = (F.length(x["xi"]) > 0) & (F.length(x["xd"]) == 0)
        seq_x = F.when(is_del, x["xd"]).otherwise(x["xi"])
        ll = F.least(x["at"], F.lit(flank))
        u = F.concat(window(x["at"] - ll, ll), seq_x)
        return let(F.struct(x["r"].alias("r"), x["a"].alias("a"), x["q"].alias("q"),
                            x["st"].alias("st"), x["at"].alias("at"), x["xd"].alias("xd"),
                            x["xi"].alias("xi"), x["after"].alias("after"),
                            is_del.alias("is_del"), is_ins.alias("is_ins"),
                            ll.alias("ll"), u.alias("u"), F.length(seq_x).alias("m")), shifted)

    def shifted(y):
        u, m, ll, at = y["u"], y["m"], y["ll"], y["at"]
        n = ll + m
        indel = (y["is_del"] | y["is_ins"]) & u.isNotNull() & (y["st"] != "unchecked")
        limit = F.when(at - ll == 0, ll - 1).otherwise(ll)
        k = F.when(indel, _leading_matches(u, n, m, limit.cast("int"), flank))
        return let(F.struct(y["r"].alias("r"), y["a"].alias("a"), y["q"].alias("q"),
                            y["st"].alias("st"), at.alias("at"), y["xd"].alias("xd"),
                            y["xi"].alias("xi"), y["after"].alias("after"), y["is_del"].alias("is_del"),
                            y["is_ins"].alias("is_ins"), indel.alias("indel"), k.alias("k"),
                            (at - k).alias("new_at"), ll.alias("ll"),
                            F.substring(u, (n - m - k + 1).cast("int"), m.cast("int")).alias("x2"),
                            F.substring(u, (n - m - k).cast("int"), 1).alias("anc")), finish)

    def finish(z):
        changed = F.length(z["xd"]) + F.length(z["xi"]) > 0
        keep = (z["st"] == "unchecked") | ~changed
        ind = z["indel"]
        # At a contig's start there is no base before the indel, so the base after it is the anchor.
        first = z["new_at"] == 0
        long = F.when(first, F.concat(z["x2"], z["after"])).otherwise(F.concat(z["anc"], z["x2"]))
        short = F.when(first, z["after"]).otherwise(z["anc"])
        return F.struct(
            F.when(keep, z["q"]).when(ind, F.greatest(z["new_at"], F.lit(1))).otherwise(z["at"] + 1)
             .cast("int").alias("norm_pos"),
            F.when(keep, z["r"]).when(ind & z["is_del"], long).when(ind, short)
            .otherwise(z["xd"]).alias("norm_ref"),
            F.when(keep, z["a"]).when(ind & z["is_ins"], long).when(ind, short)
            .otherwise(z["xi"]).alias("norm_alt"),
            F.coalesce(ind & (z["k"] == z["ll"]) & (z["new_at"] > 0), F.lit(False))
             .alias("norm_exhausted"))

    init = F.struct(ref.alias("r"), alt.alias("a"), pos.cast("long").alias("q"),
                    status.alias("st"))
    return let(init, trimmed)


def left_align(df: DataFrame, seq: str, pos: str, ref: str, alt: str,
               flank: int = DEFAULT_FLANK) -> DataFrame:
    """Add ``norm_pos, norm_ref, norm_alt, norm_exhausted`` (leftmost form, one anchor base).

    Expects upper-case alleles that agree with the genome, ``ref_status`` and
    the extended tile attached, as ``check_reference`` leaves them.
    Substitutions are trimmed to their changed bases; unchecked alleles are
    kept.  An indel in a repeat longer than ``flank`` bases moves by ``flank``
    only and is marked by ``norm_exhausted``.
    """
    out = df.withColumn("_norm", left_aligned(F.col(ref), F.col(alt), F.col(pos),
                                              F.col("ref_status"), flank))
    return out.withColumns({c: F.col("_norm")[c] for c in
                            ("norm_pos", "norm_ref", "norm_alt", "norm_exhausted")}).drop("_norm")
