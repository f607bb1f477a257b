"""Quality rules: text measures per document and verdicts per host.

Each document gets cheap text measures. The failures of every rule are counted per host (the
``source`` of a document), and each host's failure rate is shrunk towards the rate of the whole
corpus by a beta prior fitted to all hosts, so that a host with few documents is not judged by
chance. Documents of a host whose shrunken rate is above the limit are rejected with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lociform.functions.keys import let
from lociform.llm.common import SPACES, read_table, saved, words

#: Words in the windows that are searched for repeats.
WINDOW = 8
#: Host failure rate, after shrinking, above which a host's documents are rejected.
MAX_HOST_RATE = 0.75
#: Bounds of the prior's weight in documents.
PRIOR_WEIGHT = (1.0, 1e6)


def _repeated_words(tokens: Column) -> Column:
    """Words that lie in windows of 8 words found at least twice.

    Windows are compared by hash. Only texts in which a hash repeats are sorted, so the usual
    text costs one pass.
    """
    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda p, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def count(hashes: Column) -> Column:
        def repeated_starts(by_hash: Column) -> Column:
            again = F.filter(by_hash, lambda x, k: (
                F.coalesce(F.get(by_hash, k - 1)["h"] == x["h"], F.lit(False))
                | F.coalesce(F.get(by_hash, k + 1)["h"] == x["h"], F.lit(False))))
            return F.sort_array(F.transform(again, lambda x: x["at"]))
        ordered = F.sort_array(F.transform(hashes, lambda h, k: F.struct(
            h.alias("h"), k.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes),
                      let(let(ordered, repeated_starts), covered)).otherwise(F.lit(0).cast("long"))

    def windows(ws: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(ws) - (WINDOW - 1)),
                           lambda k: F.xxhash64(F.slice(ws, k, WINDOW)))

    return F.when(F.size(tokens) > WINDOW, let(windows(tokens), count)).otherwise(
        F.lit(0).cast("long"))


def text_measures(text: Column) -> Column:
    """A struct of counts for one text; all are 0 for a null or empty text.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in 8-word windows found at least twice.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")

    def counts(ws: Column) -> Column:
        return F.struct(
            F.when(F.size(ws) < 0, 0).otherwise(F.size(ws)).cast("long").alias("n_words"),
            F.length(F.array_join(ws, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias(
                "n_dup_lines"),
            _repeated_words(ws).alias("n_repeat_words"))
    return let(words(text), counts)


def base_failure(m: Column) -> Column:
    """Whether a document fails by itself: under 20 words, or over 30% in repeated windows."""
    return (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])


def rule_failures(m: Column) -> dict[str, Column]:
    """The rules whose failures are counted per host."""
    return {
        "few_words": m["n_words"] < 20,
        "repeated_words": 100 * m["n_repeat_words"] > 30 * m["n_words"],
        "symbols": 10 * m["n_symbols"] > m["n_words"],
        "repeated_lines": 10 * m["n_dup_lines"] > m["n_words"],
        "base": base_failure(m),
    }


def host_rates(measured: DataFrame, host: str, measures: str) -> DataFrame:
    """Shrunken failure rates per host.

    Returns ``host, n_docs`` and for each rule ``<rule>_rate``, the mean of the host's beta
    posterior. The prior is fitted by moments to the rates of all hosts. A null host counts as
    one host. The only value that comes to the driver is one row of sums.
    """
    rules = rule_failures(F.col(measures))
    hosts = measured.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("n_docs"),
        *[F.count_if(failed).alias(rule) for rule, failed in rules.items()])
    n = F.col("n_docs")
    sums = hosts.agg(F.sum("n_docs").alias("n"), F.count("*").alias("hosts"), *[
        x for rule in rules for x in (
            F.sum(rule).alias(rule), F.sum(F.col(rule) * F.col(rule) / n).alias(f"{rule}_sq"))
    ]).first()
    rates = []
    for rule in rules:
        alpha, beta = beta_prior(sums["n"] or 0, sums["hosts"], sums[rule] or 0,
                                 sums[f"{rule}_sq"] or 0.0)
        rates.append(((F.col(rule) + alpha) / (n + alpha + beta)).alias(f"{rule}_rate"))
    return hosts.select("host", "n_docs", *rates)


def beta_prior(n: int, hosts: int, failed: int, squares: float) -> tuple[float, float]:
    """Fit a beta prior to host failure rates by their mean and their spread.

    ``squares`` is the sum over hosts of failures squared over documents. Spread that binomial
    chance explains does not count; without any left, the prior is as heavy as it may be.
    """
    mean = (failed + 0.5) / (n + 1.0)
    low, high = PRIOR_WEIGHT
    excess = squares - n * mean * mean - hosts * mean * (1 - mean)
    between = max(0.0, excess) / max(1, n - hosts)
    weight = min(high, max(low, mean * (1 - mean) / between - 1)) if between > 0 else high
    return mean * weight, (1 - mean) * weight


def with_host_verdict(docs: DataFrame, measured: DataFrame, host: str, measures: str,
                      verdict: str, failed: Column, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Add the boolean column ``verdict``: the document passes, and so does its host.

    ``docs`` has the column ``host``, and ``failed`` tells which of its rows fail by themselves;
    ``measured`` holds ``host`` and ``measures`` for counting and is read twice. Only rejected hosts
    are joined back. They are stored first, so that Spark knows their size: it broadcasts them if they
    are few, which leaves the documents where they are, and otherwise splits the partitions of hosts
    with very many documents.
    """
    bad = F.greatest(*[F.col(f"{rule}_rate") for rule in rule_failures(F.col(measures))])
    rejected = saved(host_rates(measured, host, measures).where(bad > max_rate).select(
        F.col("host").alias("_rejected_host"), F.lit(True).alias("_rejected")), "rejected-hosts")
    joined = docs.join(rejected, F.col(host).eqNullSafe(F.col("_rejected_host")), "left")
    return joined.withColumn(
        verdict, ~failed & F.col("_rejected").isNull()
    ).drop("_rejected_host", "_rejected")


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every row of ``documents``.

    Returns ``doc_id``, the text measures, ``base_failed`` and ``kept``. A null text has no
    words and fails. Repeated rows are judged one by one; other columns are not read.
    """
    measured = saved(read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", text_measures(F.col("text")).alias("m")), "quality-measures")
    judged = with_host_verdict(measured, measured, "source", "m", "kept", base_failure(F.col("m")))
    return judged.select("doc_id", "m.*", base_failure(F.col("m")).alias("base_failed"), "kept")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with the same columns.

    Texts are measured twice, once for the hosts and once for the verdict, so that no text is
    shuffled or stored.
    """
    columns = docs.columns
    measures = text_measures(F.col("text"))
    measured = saved(docs.select("source", measures.alias("m")), "quality-measures")
    # Bound, so that a text is measured once however many of its measures the rules read.
    judged = with_host_verdict(docs, measured, "source", "m", "_kept", let(measures, base_failure))
    return judged.where("_kept").select(*[F.col(f"`{c}`") for c in columns])
