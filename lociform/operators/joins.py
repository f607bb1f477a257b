"""Join helpers that broadcast only sides whose size in bytes has been measured."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lociform.session import stored

# Sides up to this size are broadcast; beyond it Spark chooses the join.
MAX_BROADCAST_BYTES = 128 << 20


def data_bytes(df: DataFrame) -> int:
    """About how many bytes the rows of ``df`` take, summed by all tasks."""
    widths = [F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) for c in df.columns]
    return df.agg(F.sum(sum(widths, F.lit(8 * len(widths))))).first()[0] or 0


def small_enough(df: DataFrame, limit: int = MAX_BROADCAST_BYTES) -> bool:
    return data_bytes(df) <= limit


def maybe_broadcast(df: DataFrame, limit: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when its data is within ``limit`` bytes, else ``df`` unchanged."""
    return F.broadcast(df) if small_enough(df, limit) else df


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The distinct complete ``keys`` of ``df``, stored so that several lookups can share them."""
    return stored(df.select(*keys).dropna().distinct(), "lookup-keys")


def lookup_join(left: DataFrame, db: DataFrame, keys: Sequence[str],
                wanted: DataFrame | None = None) -> DataFrame:
    """Left join ``left`` to a table unique on ``keys`` without shuffling the table.

    The table is first reduced to the ``wanted`` keys (by default those of
    ``left``) with a broadcast semi join, which leaves at most one row per key.
    The reduced table is stored and broadcast in turn if it is small enough.
    With too many keys both sides shuffle.
    """
    keys = list(keys)
    if wanted is None:
        wanted = distinct_keys(left, keys)
    if small_enough(wanted):
        reduced = stored(db.join(F.broadcast(wanted), keys, "left_semi"), "lookup-rows")
        return left.join(maybe_broadcast(reduced), keys, "left")
    return left.join(db, keys, "left")
