"""The variant key (``_seq, _pos, _del, _ins``) as native Column expressions.

The key trims the longest common prefix of REF and ALT, then the longest common
suffix of what remains:

    _seq = normalised contig
    _pos = pos - 1 + p          (0-based position of the first changed base)
    _del = number of deleted bases
    _ins = inserted bases ("" for a pure deletion)

A null or empty contig, or a null or negative position, gives the sentinel
``(null, -1, -1, null)``.  A null allele counts as "".  Everything is computed
in the JVM; single-base substitutions take a ``when`` fast path that avoids the
higher-order functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lociform.functions.contig import normalize_contig

KEY_COLUMNS = ["_seq", "_pos", "_del", "_ins"]
POSITION_KEY_COLUMNS = ["_seq", "_pos"]


#: The highest position that a key can hold; far above the length of any contig.
MAX_POSITION = 2_000_000_000


def let(value: Column, body) -> Column:
    """Bind ``value`` once and evaluate ``body(value)``.

    Written as ``transform(array(value), body)[0]``: the lambda variable is
    computed once per row, so a value used many times in ``body`` is neither
    recomputed nor copied when Catalyst substitutes column aliases.
    """
    return F.get(F.transform(F.array(value), body), 0)


def common_prefix_length(a: Column, b: Column) -> Column:
    """Length of the longest common prefix of two non-null strings."""
    m = F.least(F.length(a), F.length(b))
    first_diff = F.array_position(
        F.transform(F.sequence(F.lit(1), F.greatest(m, F.lit(1))),
                    lambda i: F.substring(a, i, 1) != F.substring(b, i, 1)),
        True,
    )
    # array_position is 1-based and 0 when nothing differs.
    return F.when(m == 0, F.lit(0)).when(first_diff == 0, m).otherwise(
        F.least(first_diff.cast("int") - 1, m))


def variant_key_struct(chrom: Column, pos: Column, ref: Column, alt: Column) -> Column:
    """``struct<_seq, _pos, _del, _ins>`` for a raw ``chr, pos, ref, alt`` (pos 1-based)."""

    def with_prefix(v):
        r, a = v["r"], v["a"]
        snv = (F.length(r) == 1) & (F.length(a) == 1)
        p = (F.when(snv, F.when(r == a, F.lit(1)).otherwise(F.lit(0)))
             .otherwise(common_prefix_length(r, a)))
        return let(F.struct(v["c"].alias("c"), v["q"].alias("q"), p.alias("p"),
                            F.substring(r, p + 1, 1 << 30).alias("rr"),
                            F.substring(a, p + 1, 1 << 30).alias("ar")), with_suffix)

    def with_suffix(w):
        rr, ar = w["rr"], w["ar"]
        s = (F.when((F.length(rr) <= 1) & (F.length(ar) <= 1),
                    F.when((F.length(rr) == 1) & (rr == ar), F.lit(1)).otherwise(F.lit(0)))
             .otherwise(common_prefix_length(F.reverse(rr), F.reverse(ar))))
        return let(F.struct(w["c"].alias("c"), w["q"].alias("q"), w["p"].alias("p"),
                            rr.alias("rr"), ar.alias("ar"), s.alias("s")), finish)

    def finish(x):
        c, q = x["c"], x["q"]
        valid = has_valid_locus(c, q)
        return F.struct(
            F.when(valid, normalize_contig(c)).alias("_seq"),
            F.when(valid, q - 1 + x["p"]).otherwise(F.lit(-1)).try_cast("int").alias("_pos"),
            F.when(valid, F.length(x["rr"]) - x["s"]).otherwise(F.lit(-1)).cast("int").alias("_del"),
            F.when(valid, F.substring(x["ar"], 1, F.length(x["ar"]) - x["s"])).alias("_ins"))

    init = F.struct(F.coalesce(ref, F.lit("")).alias("r"), F.coalesce(alt, F.lit("")).alias("a"),
                    chrom.alias("c"), pos.cast("long").alias("q"))
    return let(init, with_prefix)


def variant_key(chrom: Column, pos: Column, ref: Column, alt: Column) -> dict[str, Column]:
    """The four key columns for a raw ``chr, pos, ref, alt`` (pos 1-based)."""
    k = variant_key_struct(chrom, pos, ref, alt)
    return {c: k[c] for c in KEY_COLUMNS}


def add_variant_key(df: DataFrame, chrom: Column, pos: Column, ref: Column,
                    alt: Column) -> DataFrame:
    """Add the four key columns (computed once per row as one struct)."""
    out = df.withColumn("_key", variant_key_struct(chrom, pos, ref, alt))
    return out.withColumns({c: F.col("_key")[c] for c in KEY_COLUMNS}).drop("_key")


def with_variant_key(df: DataFrame, chrom: str = "chr", pos: str = "pos", ref: str = "ref",
                     alt: str = "alt", drop_raw: bool = True) -> DataFrame:
    """Add the variant key columns; by default replace the raw four columns."""
    out = add_variant_key(df, F.col(chrom), F.col(pos), F.col(ref), F.col(alt))
    if drop_raw:
        out = out.drop(*[c for c in (chrom, pos, ref, alt) if c not in KEY_COLUMNS])
    return out


def has_valid_locus(chrom: Column, pos: Column) -> Column:
    """True when a record can be keyed: a non-empty contig and a position from 0 to ``MAX_POSITION``."""
    return (chrom.isNotNull() & (F.length(chrom) > 0) & pos.isNotNull()
            & pos.between(0, MAX_POSITION))
