"""Contig name normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_contig(chrom: Column) -> Column:
    """Contig as stored in ``_seq``: a leading literal ``chr`` removed, ``MT`` as ``M``.

    Only the literal prefix is removed, so scaffold names such as ``hs37d5``
    are kept whole and position and variant keys always agree.
    """
    bare = F.regexp_replace(chrom, r"^chr", "")
    return F.when(bare == F.lit("MT"), F.lit("M")).otherwise(bare)


def accession_to_contig(chrom: Column) -> Column:
    """RefSeq chromosome accession to contig name; null for anything else.

    ``NC_0000NN.v`` becomes ``NN`` without leading zeros, 23 is X, 24 is Y and
    the mitochondrial accession ``NC_012920.v`` is M.  Scaffolds (``NT_``,
    ``NW_``) and unknown names give null.
    """
    num = F.regexp_extract(chrom, r"^NC_0000([0-9]{2})\.[0-9]+$", 1)
    n = F.when(num != "", num.cast("int"))
    return (
        F.when(chrom.rlike(r"^NC_012920\.[0-9]+$"), F.lit("M"))
        .when(n == 23, F.lit("X"))
        .when(n == 24, F.lit("Y"))
        .when((n >= 1) & (n <= 22), n.cast("string"))
    )


def add_chr_prefix(chrom: Column) -> Column:
    """Prefix ``chr`` to numbered, X, Y and M contigs only (FASTA naming)."""
    return F.when(chrom.rlike(r"^([0-9]+|X|Y|M)$"), F.concat(F.lit("chr"), chrom)).otherwise(chrom)


def is_scaffold(chrom: Column) -> Column:
    """True for RefSeq scaffold accessions (``NT_`` or ``NW_``)."""
    return chrom.rlike(r"^N[TW]_")
