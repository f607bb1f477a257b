"""Resolve transcript HGVS substitutions (``T:c.N[+-d]X>Y``) to genomic variants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lociform.functions.text import complement
from lociform.operators.joins import maybe_broadcast

HGVS_SUBSTITUTION = r"^([^:\s]+):c\.([0-9]+)(?:([+-])([0-9]+))?([ACGTacgt])>([ACGTacgt])$"


def parse_hgvs(name: Column) -> dict[str, Column]:
    """Parts of a coding substitution; all null when the name has another form."""
    def part(i: int) -> Column:
        v = F.regexp_extract(name, HGVS_SUBSTITUTION, i)
        return F.when(name.rlike(HGVS_SUBSTITUTION) & (v != ""), v)
    sign = part(3)
    off = part(4).cast("long")
    return {
        "_h_tx": part(1),
        "_h_c": part(2).cast("long"),
        "_h_off": F.when(sign == "-", -off).otherwise(F.coalesce(off, F.lit(0))),
        "_h_ref": F.upper(part(5)),
        "_h_alt": F.upper(part(6)),
        "_h_ok": F.coalesce(name.rlike(HGVS_SUBSTITUTION), F.lit(False)),
    }


def resolve_hgvs(df: DataFrame, name: Column, exons: DataFrame) -> DataFrame:
    """Add ``chr, pos, ref, alt`` (1-based, genomic strand) and ``hgvs_reject``.

    The exon of transcript T whose coding range ``[coding_start, coding_start +
    end - start)`` holds N gives ``g = start + (N - coding_start)`` on ``+`` or
    ``end - 1 - (N - coding_start)`` on ``-``; an intronic offset ``+d`` moves d
    bases downstream in the transcript and ``-d`` upstream.  Alleles are
    complemented on ``-``.  The exon table (a fixed annotation) is broadcast
    when within the checked size.
    """
    ex = maybe_broadcast(exons.select(
        F.col("transcript").alias("_e_tx"), F.col("_seq").alias("_e_seq"),
        F.col("strand").alias("_e_strand"), F.col("start").alias("_e_start"),
        F.col("end").alias("_e_end"), F.col("coding_start").alias("_e_cs")))
    parsed = df.withColumns(parse_hgvs(name))
    cond = ((F.col("_h_tx") == F.col("_e_tx")) & (F.col("_e_cs") <= F.col("_h_c"))
            & (F.col("_h_c") < F.col("_e_cs") + F.col("_e_end") - F.col("_e_start")))
    j = parsed.join(ex, cond, "left")
    minus = F.col("_e_strand") == "-"
    k = F.col("_h_c") - F.col("_e_cs")
    g = F.when(minus, F.col("_e_end") - 1 - k).otherwise(F.col("_e_start") + k)
    g = F.when(minus, g - F.col("_h_off")).otherwise(g + F.col("_h_off"))
    reject = (F.when(~F.col("_h_ok"), F.lit("not a coding substitution"))
              .when(F.col("_e_tx").isNull(), F.lit("unknown transcript or position outside its exons")))
    out = j.withColumns({
        "chr": F.col("_e_seq"),
        "pos": (g + 1).cast("long"),
        "ref": F.when(minus, complement(F.col("_h_ref"))).otherwise(F.col("_h_ref")),
        "alt": F.when(minus, complement(F.col("_h_alt"))).otherwise(F.col("_h_alt")),
        "hgvs_reject": reject,
    })
    return out.drop(*[c for c in out.columns if c.startswith("_h_") or c.startswith("_e_")])
