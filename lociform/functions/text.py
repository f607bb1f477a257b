"""Small text and value cleaners used by the source builders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = "\u00a0"

# Reverse-complement table for DNA (upper and lower case); other letters are kept.
DNA_FROM = "ACGTNacgtn"
DNA_TO = "TGCANtgcan"


def clean_nbsp(c: Column) -> Column:
    """Non-breaking spaces become ordinary spaces."""
    return F.translate(c, NBSP, " ")


def clean_allele(c: Column) -> Column:
    """Remove every ``:`` (the gap marker), so ``:`` alone is the empty allele."""
    return F.translate(c, ":", "")


def percent_to_fraction(c: Column) -> Column:
    """A percentage as a fraction (double)."""
    return c.cast("double") / 100.0


def strip_commas(c: Column) -> Column:
    """Remove every comma (review-status values such as ``a,_b`` become ``a_b``)."""
    return F.translate(c, ",", "")


def locus_position(locus: Column) -> Column:
    """The integer after ``:`` in a locus such as ``chrM:73``."""
    return F.split_part(locus, F.lit(":"), F.lit(2)).try_cast("int")


def list_literal(c: Column) -> Column:
    """A Python-style list literal of strings (either quote style) as ``array<string>``."""
    as_json = F.regexp_replace(c, "'", '"')
    return F.from_json(as_json, "array<string>")


def reverse_complement(c: Column) -> Column:
    return F.reverse(F.translate(c, DNA_FROM, DNA_TO))


def complement(c: Column) -> Column:
    return F.translate(c, DNA_FROM, DNA_TO)


def classify_pathogenicity(text: Column) -> Column:
    """``Disease-causing`` (>= 0.9), ``Benign`` (<= 0.1) or ``VUS`` by the written decimal.

    The comparison is made on the decimal text cast to DECIMAL, so a written
    0.9 or 0.1 lands exactly on its threshold; text that is not a number gives
    null.
    """
    d = F.trim(text).try_cast("decimal(38,18)")
    return (F.when(d.isNull(), None)
            .when(d >= F.lit(0.9).cast("decimal(38,18)"), F.lit("Disease-causing"))
            .when(d <= F.lit(0.1).cast("decimal(38,18)"), F.lit("Benign"))
            .otherwise(F.lit("VUS")))
