"""One row per key.

All variants use ``groupBy`` with ``min_by``/``max_by`` so Spark combines rows
map-side before the shuffle: a key that holds a third of the input still
reaches its reducer as one row per map task, never as one huge group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One whole row per ``keys``: the row with the smallest ``order`` tuple.

    With ``order`` = the input position (file, line number, allele) the result
    is deterministic and equals "first in file order".
    """
    payload = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    best = F.min_by(F.struct(*[F.col(c) for c in payload]), F.struct(*order_cols)).alias("_row")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_row")[c].alias(c) for c in payload])


def keep_best(df: DataFrame, keys: Sequence[str], score: str,
              tie_break: Sequence[str]) -> DataFrame:
    """One whole row per ``keys``: the highest numeric ``score``, nulls last, ties by smallest ``tie_break``."""
    payload = [c for c in df.columns if c not in keys]
    rank = F.struct(F.col(score).isNull().alias("_null"), (-F.col(score)).alias("_neg"),
                    *[F.col(c) for c in tie_break])
    best = F.min_by(F.struct(*[F.col(c) for c in payload]), rank).alias("_row")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_row")[c].alias(c) for c in payload])


def first_per_id(df: DataFrame, group: Sequence[str], id_col: str,
                 order: Sequence[str]) -> DataFrame:
    """The first row (by ``order``) of every ``id_col`` value within ``group``.

    All null ids count as one id.  A hot id is combined map-side like any key.
    """
    idk = F.coalesce(F.col(id_col), F.lit("\u0000"))
    return keep_first(df.withColumn("_idk", idk), [*group, "_idk"], order).drop("_idk")
