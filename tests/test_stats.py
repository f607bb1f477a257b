import math

import pytest
from pyspark.sql import functions as F

from lociform.functions.stats import masked_allele_balance, normal_cdf, null_empty_histogram


def hist(bins):
    counts = [0] * 20
    for i, c in bins.items():
        counts[i] = c
    return "|".join(str(c) for c in counts)


# histogram -> (stored ab_mean, stored ab_p_value); None is null.
CASES = [
    ({4: 10, 5: 10}, 0.25, 0.0),
    ({0: 2, 9: 2}, 0.25, 0.013134),
    ({0: 1, 9: 1}, 0.25, None),
    ({6: 10, 7: 10}, None, None),
    ({9: 10, 10: 10}, None, None),
    ({14: 10, 15: 10}, None, None),
    ({4: 1}, 0.225, 0.0),
]


def test_allele_balance_masking(spark):
    rows = [(i, hist(b)) for i, (b, _, _) in enumerate(CASES)]
    rows += [(100, None), (101, hist({})), (102, "1|2|3"), (103, "a|" + hist({})[2:])]
    df = spark.createDataFrame(rows, "i int, h string")
    got = {r.i: r for r in df.select("i", *[c.alias(n) for n, c in
                                            masked_allele_balance(F.col("h")).items()]).collect()}
    for i, (_, mean, p) in enumerate(CASES):
        r = got[i]
        if mean is None:
            assert r.ab_mean is None
        else:
            assert r.ab_mean == pytest.approx(mean, abs=1e-6)
        if p is None:
            assert r.ab_p_value is None
        else:
            assert r.ab_p_value == pytest.approx(p, abs=1e-6)
    for i in (100, 101, 102, 103):
        assert got[i].ab_mean is None and got[i].ab_p_value is None


def test_normal_cdf_against_erfc(spark):
    zs = [x / 4.0 for x in range(-40, 41)]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    got = [r[0] for r in df.select(normal_cdf(F.col("z"))).collect()]
    for z, p in zip(zs, got):
        assert p == pytest.approx(0.5 * math.erfc(-z / math.sqrt(2)), abs=1e-7)


def test_all_zero_histograms_become_null(spark):
    df = spark.createDataFrame([("0|0|0",), ("0",), ("0|1",), (None,)], "h string")
    got = [r[0] for r in df.select(null_empty_histogram(F.col("h"))).collect()]
    assert got == [None, None, "0|1", None]
