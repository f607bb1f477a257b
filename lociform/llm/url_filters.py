"""URL filters: host and path rules, spread over the link graph.

A url that a rule fits gets the rule's verdict. All other urls are judged by their host: trust
flows along links from the hosts with allowed pages (personalised PageRank), and distrust flows
against the links from the hosts with blocked pages, so that who links to a blocked host is
distrusted. A host whose distrust passes a threshold and its trust is blocked.

Scores are not normalised by the number of seeds: a seed counts 1 in any corpus, so thresholds
mean the same at every size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lociform.llm.common import read_table, saved
from lociform.session import cut_lineage

#: (host, start of path, verdict). A rule fits the host and its subdomains; the longest wins.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))

DAMPING = 0.85
MIN_DISTRUST = 0.05
#: Propagation ends when all that still moves, taken together, is at most this. What is left out could
#: then change no host's score by more, whatever the number of seeds.
TOLERANCE = 1e-4

LINKED_HOST = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/"'?#\s>]+)"""


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other characters unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end; empty without one."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct (rule, verdict), or null.

    The rule list is part of the expression, so it is meant for up to some hundred rules.
    """
    fits = [F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
            for h, p, v in sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def host_edges(pages: DataFrame, host: str, html: str) -> DataFrame:
    """Distinct links between different hosts: ``src, dst``."""
    links = pages.select(F.col(host).alias("src"), F.explode(F.array_distinct(
        F.regexp_extract_all(html, F.lit(LINKED_HOST), 1))).alias("dst"))
    return links.withColumn("dst", lower_ascii(F.col("dst"))).where(
        (F.col("src") != "") & (F.col("dst") != "") & (F.col("src") != F.col("dst"))).distinct()


def spread(seeds: DataFrame, edges: DataFrame, damping: float = DAMPING,
           tolerance: float = TOLERANCE) -> DataFrame:
    """Trust and distrust per host: ``host, trust, distrust``.

    ``seeds`` has ``host, trust, distrust`` with seed weights from 0 to 1. Both flows are one
    table keyed by (flow, host), so that each step is one join and one sum. A step only moves
    what arrived in the step before; its result is checkpointed, so that a lost executor costs
    one step. Each step moves at most ``damping`` of the one before, so the steps end, and their
    number grows with the logarithm of the number of seeds. Hosts that nothing reaches have no row.
    """
    forward = edges.select(F.lit("trust").alias("flow"), F.col("src").alias("at"), F.col("dst").alias("to"))
    backward = edges.select(F.lit("distrust").alias("flow"), F.col("dst").alias("at"), F.col("src").alias("to"))
    routes = forward.union(backward)
    degree = routes.groupBy("flow", "at").agg((F.lit(damping) / F.count("*")).alias("share"))
    routes = saved(routes.join(degree, ["flow", "at"]).withColumnRenamed("flow", "route"), "host-routes")
    moving = cut_lineage(seeds.select("host", F.explode(F.create_map(
        F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("flow", "score")
    ).where("score > 0").select("flow", "host", F.col("score").cast("double")))
    parts, moved = [moving], moving.agg(F.sum("score")).first()[0] or 0.0
    while moved > tolerance:
        moving = cut_lineage(moving.join(
            routes, (F.col("flow") == F.col("route")) & (F.col("host") == F.col("at"))
        ).groupBy("flow", F.col("to").alias("host")).agg(
            F.sum(F.col("score") * F.col("share")).alias("score")))
        moved = moving.agg(F.sum("score")).first()[0] or 0.0
        if moved:
            parts.append(moving)
    scores = parts[0]
    for part in parts[1:]:
        scores = scores.union(part)
    return scores.groupBy("host").agg(*[
        (F.lit(1 - damping) * F.sum(F.when(F.col("flow") == flow, F.col("score")).otherwise(0.0))
         ).alias(flow) for flow in ("trust", "distrust")])


def judge_urls(pages: DataFrame, id_column: str, url_column: str, html_column: str,
               rules=RULES, min_distrust: float = MIN_DISTRUST) -> DataFrame:
    """Judge every row: ``id_column, host, path, rule, verdict`` and the host's scores.

    A null url, or one without ``://``, has an empty host and path, fits no rule and is allowed.
    Null pages have no links. Repeated rows are judged one by one and other columns are not read.
    """
    host, path = url_host(F.col(url_column)), url_path(F.col(url_column))
    named = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"),
                         F.col(html_column).alias("html"))
    hit = matching_rule(F.col("host"), F.col("path"), rules)
    judged = named.withColumn("hit", hit)
    seeds = judged.where(F.col("host") != "").groupBy("host").agg(*[
        (F.count_if(F.col("hit.verdict") == verdict) / F.count("*")).alias(flow)
        for verdict, flow in (("allow", "trust"), ("block", "distrust"))])
    scores = spread(seeds, host_edges(named, "host", "html"))
    scores = saved(scores.select(F.col("host").alias("_host"), "trust", "distrust"), "host-scores")
    blocked = (F.col("distrust") >= min_distrust) & (F.col("distrust") > F.col("trust"))
    return judged.drop("html").join(scores, F.col("host") == F.col("_host"), "left").select(
        F.col("id").alias(id_column), "host", "path", "hit.rule",
        F.coalesce("hit.verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"))


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict for the url of every row of ``pages``, by rule or by host."""
    return judge_urls(read_table(spark, tables_dir, "pages"), "page_id", "url", "html")
