"""Allele-balance statistics from a 20-bin histogram, as Column expressions.

Counts ``c[i]`` (i = 0..19) sit at bin centres ``x[i] = (2i + 1) / 40``:

    N = sum(c)   m = sum(c x) / N   v = sum(c (x - m)^2) / N  (0 when N <= 1)
    z = (m - 0.5) / sqrt(v / N + 1e-10)      p = Phi(z)

``Phi`` is the standard normal CDF; Spark SQL has no ``erf``, so it is the
rational approximation 26.2.17 of Abramowitz and Stegun (absolute error below
7.5e-8).  The mean threshold is compared on integer sums so it is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lociform.functions.keys import let

N_BINS = 20

# Abramowitz and Stegun 26.2.17 coefficients for the normal CDF.
AS_P = 0.2316419
AS_B = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def normal_cdf(z: Column) -> Column:
    """Standard normal CDF of a double column."""
    x = F.abs(z)
    t = 1.0 / (1.0 + AS_P * x)
    poly = t * (AS_B[0] + t * (AS_B[1] + t * (AS_B[2] + t * (AS_B[3] + t * AS_B[4]))))
    upper_tail = F.exp(-x * x / 2.0) / F.sqrt(F.lit(2.0 * 3.141592653589793)) * poly
    return F.when(z.isNull(), None).when(z >= 0, 1.0 - upper_tail).otherwise(upper_tail)


def histogram_counts(hist: Column, n_bins: int = N_BINS) -> Column:
    """``array<bigint>`` of the pipe-separated counts, or null unless exactly ``n_bins`` integers >= 0."""
    parts = F.split(hist, r"\|")
    ints = F.transform(parts, lambda s: F.trim(s).try_cast("bigint"))
    ok = (F.size(parts) == n_bins) & F.forall(ints, lambda v: v.isNotNull() & (v >= 0))
    return F.when(hist.isNotNull() & ok, ints)


def allele_balance_struct(hist: Column) -> Column:
    """``struct<p_value, mean, low_mean>`` of an allele-balance histogram.

    All three are null for a null or malformed histogram; a zero total gives
    ``p_value`` 1.0 and ``mean`` 0.5.  ``low_mean`` is ``mean <= 0.3`` decided
    on integer sums (``sum c (2i+1) <= 12 N``).  Every intermediate is bound
    once with ``let``.
    """

    def sums(c: Column) -> Column:
        n = F.aggregate(c, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
        s1 = F.aggregate(F.transform(c, lambda x, i: x * (2 * i + 1)),
                         F.lit(0).cast("bigint"), lambda acc, v: acc + v)
        return let(F.struct(c.alias("c"), n.alias("n"), s1.alias("s1")), moments)

    def moments(v: Column) -> Column:
        n, s1 = v["n"], v["s1"]
        mean = F.try_divide(s1.cast("double"), n.cast("double") * 40.0)
        return let(F.struct(v["c"].alias("c"), n.alias("n"), s1.alias("s1"), mean.alias("m")),
                   variance)

    def variance(w: Column) -> Column:
        m, n = w["m"], w["n"]
        ss = F.aggregate(F.transform(w["c"], lambda x, i: x.cast("double") * F.pow((2 * i + 1) / 40.0 - m, 2)),
                         F.lit(0.0), lambda acc, v: acc + v)
        var = F.when(n <= 1, F.lit(0.0)).otherwise(F.try_divide(ss, n.cast("double")))
        z = (m - 0.5) / F.sqrt(F.try_divide(var, n.cast("double")) + 1e-10)
        return let(F.struct(n.alias("n"), w["s1"].alias("s1"), m.alias("m"), z.alias("z")), finish)

    def finish(y: Column) -> Column:
        empty = y["n"] == 0
        return F.struct(
            F.when(empty, F.lit(1.0)).otherwise(normal_cdf(y["z"])).alias("p_value"),
            F.when(empty, F.lit(0.5)).otherwise(y["m"]).alias("mean"),
            F.when(empty, F.lit(False)).otherwise(y["s1"] <= 12 * y["n"]).alias("low_mean"))

    counts = histogram_counts(hist)
    return F.when(counts.isNotNull(), let(counts, sums))


def allele_balance(hist: Column) -> dict[str, Column]:
    """``p_value``, ``mean`` and ``low_mean`` of an allele-balance histogram (see the struct form)."""
    ab = allele_balance_struct(hist)
    return {k: ab[k] for k in ("p_value", "mean", "low_mean")}


def normal_cdf_bound(z: Column) -> Column:
    """``normal_cdf`` with ``z`` evaluated once."""
    return let(z, normal_cdf)


def masked_allele_balance(hist: Column, alpha: float = 0.05) -> dict[str, Column]:
    """Stored statistics: ``ab_mean`` kept when mean <= 0.3, ``ab_p_value`` when also p <= alpha."""

    def mask(ab: Column) -> Column:
        keep_mean = F.coalesce(ab["low_mean"], F.lit(False))
        return F.struct(
            F.when(keep_mean & (ab["p_value"] <= alpha), ab["p_value"]).cast("float").alias("p"),
            F.when(keep_mean, ab["mean"]).cast("float").alias("m"))

    masked = let(allele_balance_struct(hist), mask)
    return {"ab_p_value": masked["p"], "ab_mean": masked["m"]}


def null_empty_histogram(hist: Column) -> Column:
    """A histogram whose counts are all zero (any length) becomes null."""
    return F.when(~hist.rlike(r"^\s*0+(\.0*)?(\s*\|\s*0+(\.0*)?)*\s*$"), hist)
