"""A user's VCF alleles, keyed for annotation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lociform.functions.keys import KEY_COLUMNS, add_variant_key
from lociform.sources.vcf import split_alleles, vcf_records

ALLELE_ID = ["file", "line_no", "allele_index"]


def sample_alleles(lines: DataFrame, upper: bool = False) -> DataFrame:
    """One row per file, line and ALT allele with raw ``chr, pos, ref, alt`` and the key.

    Lines that cannot be keyed keep their row with the key ``(null, -1, -1, null)``.
    """
    rec = vcf_records(lines)
    rows = split_alleles(rec).select(
        *ALLELE_ID, F.col("CHROM").alias("chr"), F.col("POS").alias("pos"),
        F.col("REF").alias("ref"), F.col("ALT").alias("alt"))
    r, a = F.col("ref"), F.col("alt")
    if upper:
        r, a = F.upper(r), F.upper(a)
    return add_variant_key(rows, F.col("chr"), F.col("pos"), r, a)


def keyed_sample_alleles(lines: DataFrame) -> DataFrame:
    """``file, line_no, allele_index`` and the variant key."""
    return sample_alleles(lines).select(*ALLELE_ID, *KEY_COLUMNS)
