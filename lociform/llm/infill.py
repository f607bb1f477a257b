"""Fill-in-middle transformation: texts rearranged so that a model learns to fill gaps.

A text is cut at two points into prefix, middle and suffix, and written with the middle last. The
points lie between units, which a pattern describes: characters here, but words or lines work as well.
One match of the repeated unit keeps the end of every repetition, and so gives the number of units and
the places of both cuts. All random choices follow from a hash of the seed and the row's id.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lociform.llm.common import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CHARACTER = "(?s:.)"
SEED = 1
#: Of 100 texts, how many are rearranged, and how many of those start with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
PLAIN, PSM, SPM = "plain", "psm", "spm"


@lru_cache(8)
def repeated(unit: str) -> regex.Pattern:
    return regex.compile(f"({unit})*")


def cut_offsets(text: str, first: int, second: int, unit: str = CHARACTER) -> tuple[int, int, int] | None:
    """The number of units of ``text`` and the characters before its two cuts.

    The cuts come after ``first`` and ``second`` units, modulo one more than there are. A text that does
    not consist of whole units gives none.
    """
    match = repeated(unit).fullmatch(text)
    if not match:
        return None
    ends = match.ends(1)
    n = len(ends)
    before, behind = sorted((first % (n + 1), second % (n + 1)))
    return n, ends[before - 1] if before else 0, ends[behind - 1] if behind else 0


def cuts(text: Column, first: Column, second: Column, unit: str = CHARACTER) -> Column:
    """``cut_offsets`` as a column: ``n, before, behind``."""
    def cut(texts: pa.Array, firsts: pa.Array, seconds: pa.Array) -> pa.Array:
        rows = (cut_offsets(t.as_py(), a.as_py(), b.as_py(), unit) for t, a, b in zip(texts, firsts, seconds))
        return pa.array([r and dict(zip(("n", "before", "behind"), r)) for r in rows],
                        pa.struct([(name, pa.int64()) for name in ("n", "before", "behind")]))
    return F.arrow_udf(cut, "n long, before long, behind long")(text, first, second)


def fill_in_middle(docs: DataFrame, id_column: str, text_column: str, unit: str = CHARACTER,
                   seed: int = SEED) -> DataFrame:
    """Rearrange every text: ``id_column, n, form, prefix_chars, middle_chars, output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``: a text
    that is empty, not made of whole units or has a marker in it already, and a share of the others, stay
    as they are and have no character counts. A null text counts as empty. Repeated rows are cut alike,
    and rows without an id as if it were empty. Other columns are not read. Matching takes about 60
    bytes of memory for each unit of a text.
    """
    draws = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"), *[
        F.conv(F.substring(draws, 8 * k + 1, 8), 16, 10).cast("long").alias(f"draw{k}") for k in range(4)])
    text, cut = F.col("text"), F.col("cut")
    plain = (text == "") | cut.isNull() | (F.col("draw2") % 100 >= REARRANGED)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        plain |= text.contains(marker)
    rows = rows.withColumn("cut", cuts(text, F.col("draw0"), F.col("draw1"), unit)).withColumn(
        "form", F.when(plain, PLAIN).when(F.col("draw3") % 100 < SUFFIX_FIRST, SPM).otherwise(PSM))
    prefix = F.concat(F.lit(PREFIX), F.substring(text, F.lit(1), cut["before"].cast("int")))
    middle = F.concat(F.lit(MIDDLE), F.substring(text, cut["before"].cast("int") + 1,
                                                 (cut["behind"] - cut["before"]).cast("int")))
    suffix = F.concat(F.lit(SUFFIX), F.substring(text, cut["behind"].cast("int") + 1, F.length(text)))
    moved = F.col("form") != PLAIN
    return rows.select(
        F.col("id").alias(id_column), cut["n"].alias("n"), "form",
        F.when(moved, cut["before"]).alias("prefix_chars"),
        F.when(moved, cut["behind"] - cut["before"]).alias("middle_chars"),
        F.when(F.col("form") == PSM, F.concat(prefix, suffix, middle)).when(
            F.col("form") == SPM, F.concat(suffix, prefix, middle)).otherwise(text).alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made ``output``."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    return F.when(form == PSM, F.concat(parts[1], parts[3], parts[2])).when(
        form == SPM, F.concat(parts[2], parts[3], parts[1])).otherwise(output)


def digest_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rearrange all ``documents``; digests of the outputs and of the texts restored from them.

    The columns are ``doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256``.
    """
    made = fill_in_middle(read_table(spark, tables_dir, "documents"), "doc_id", "text")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
