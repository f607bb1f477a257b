"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it wrote. Quality rules drop failing documents, exact and near
copies are reduced to one document each, secrets are replaced in the texts, and what is left is
tokenised and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lociform.llm import exact_dedup, jaccard_join, packing, quality, secrets
from lociform.llm.common import read_table, saved


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from a failing host."""
    return quality.keep_good_documents(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    return exact_dedup.drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of similar documents."""
    return jaccard_join.keep_one_of_each_group(docs)


def replace_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; all documents stay."""
    return secrets.redact_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Make training sequences of 1,024 tokens from the tokens of all documents."""
    return packing.whole_ids(packing.sequences(packing.pack_texts(docs, packing.default_tokenizer())))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("exact dedup", remove_exact_copies),
    ("near copies", remove_near_copies),
    ("secret scans", replace_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
