"""Interval operators: expanding score intervals to bases, binned overlap joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lociform.operators.dedup import keep_first

DEFAULT_BIN = 1 << 16


def expand_intervals(df: DataFrame, group: Sequence[str], start: str = "start", end: str = "end",
                     order: Sequence[str] = ("file", "line_no"), bin_size: int = DEFAULT_BIN,
                     dedup: bool = True) -> DataFrame:
    """One row per base of every half-open ``[start, end)``; empty or reversed intervals give none.

    Intervals are cut at ``bin_size`` boundaries and shuffled by ranges of ``group + bin``
    while they are still intervals (a few rows), so the per-base rows are made
    after the exchange.  The per-base deduplication groups by ``group, bin,
    _pos``, which the interval shuffle already satisfies, so no second exchange
    of per-base rows happens; where intervals overlap the first line wins.
    """
    d = df.filter(F.col(end) > F.col(start))
    d = d.withColumn("_bin", F.explode(F.sequence(F.floor(F.col(start) / bin_size),
                                                  F.floor((F.col(end) - 1) / bin_size))))
    d = (d.withColumn("_s", F.greatest(F.col(start), F.col("_bin") * bin_size))
         .withColumn("_e", F.least(F.col(end), (F.col("_bin") + 1) * bin_size))
         .repartitionByRange(*group, "_bin"))
    bases = (d.withColumn("_pos", F.explode(F.sequence(F.col("_s").cast("int"),
                                                       (F.col("_e") - 1).cast("int"))))
             .drop("_s", "_e", start, end))
    if not dedup:
        return bases.drop("_bin")
    return keep_first(bases, [*group, "_bin", "_pos"], list(order)).drop("_bin")


def bins_of(start: Column, end: Column, bin_size: int) -> Column:
    """Bins touched by the half-open range ``[start, end)`` (at least one bin)."""
    return F.sequence(F.floor(start / bin_size),
                      F.floor(F.greatest(end - 1, start) / bin_size))
