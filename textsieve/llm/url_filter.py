"""URL verdicts from path rules, and from trust and distrust that spread over links of hosts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsieve.llm.tables import written
from textsieve.session import cut_lineage

#: Verdict and host with the start of the path; the longest rule that fits wins.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Host of a URL in lower case; empty for null or without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")),
                       UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Path of a URL without query and fragment; empty like the host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule for the host or a domain above it whose path the URL's starts with."""
    found = F.lit(None).cast("string")
    for _, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def host_links(pages: DataFrame, host: str = "host", html: str = "html") -> DataFrame:
    """Number ``n`` of links between every two different hosts (``source``, ``target``)."""
    return (pages.select(F.col(host).alias("source"), F.explode(
                F.regexp_extract_all(F.col(html), F.lit(LINK), F.lit(1))).alias("target"))
            .withColumn("target", F.translate("target", UPPER, LOWER))
            .where("source <> '' and source <> target")
            .groupBy("source", "target").agg(F.count("*").alias("n")))


def spread_trust(seeds: DataFrame, links: DataFrame, damping: float = 0.85,
                 rounds: int = 30, tolerance: float = 1e-4) -> DataFrame:
    """Personalised PageRank of hosts: one ``rank`` for each ``kind`` and ``host``.

    ``seeds`` names the ``kind``, "trust" or "distrust", of the ``host``s that start with
    one unit each. Trust follows the links, and each host divides its own among the
    hosts that it links to. Distrust goes against the links: a host takes it from
    each host that it links to by that one's part in its links, so that it doesn't
    shrink with the number of hosts that link to a distrusted one. Rounds end when
    the ranks change by less than ``tolerance`` in all.
    """
    parts = links.join(links.groupBy("source").agg(F.sum("n").alias("total")), "source").withColumn(
        "share", F.col("n") / F.col("total"))
    flows = cut_lineage(parts.select(F.explode(F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "share"),
        F.struct(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to"), "share")
    )).alias("flow")).select("flow.*"))
    start = seeds.select("kind", "host", F.lit(1 - damping).alias("rank"))
    ranks = cut_lineage(start)
    for _ in range(rounds):
        sent = ranks.join(flows, ["kind", "host"]).select(
            "kind", F.col("to").alias("host"), (damping * F.col("rank") * F.col("share")).alias("rank"))
        new = cut_lineage(start.unionAll(sent).groupBy("kind", "host").agg(F.sum("rank").alias("rank")))
        moved = (new.unionAll(ranks.withColumn("rank", -F.col("rank"))).groupBy("kind", "host")
                 .agg(F.abs(F.sum("rank")).alias("by")).agg(F.sum("by")).first()[0])
        ranks = new
        if (moved or 0) < tolerance:
            break
    return ranks


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES,
               page_id: str = "page_id", url: str = "url", html: str = "html",
               least_distrust: float = 0.01) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages``.

    Where no rule fits, the host decides. Hosts with most of their pages allowed
    by rules are trusted from the start, those with most of them blocked are
    distrusted, and both spread over the links between hosts: trust as in PageRank,
    distrust by the part of a host's own links that leads to distrusted hosts. A host is blocked if its distrust
    exceeds its trust and ``least_distrust``, which for direct links is about a
    thirteenth of them; hosts that neither reaches are allowed, and so are URLs
    without a host. Null pages have no links; repeated rows stay.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(html).alias("html"),
                        host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    rows = rows.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    verdicts = reduce(lambda found, r: F.when(F.col("rule") == r[1], r[0]).otherwise(found),
                      rules, F.lit(None).cast("string"))
    judged = rows.withColumn("verdict", verdicts)
    share = lambda verdict: F.avg(F.when(F.col("verdict") == verdict, 1.0).otherwise(0.0))
    seeds = (judged.where("host <> ''").groupBy("host")
             .agg(share("allow").alias("allowed"), share("block").alias("blocked"))
             .select("host", F.when(F.col("allowed") > 0.5, "trust").when(
                 F.col("blocked") > 0.5, "distrust").alias("kind")).where("kind is not null"))
    ranks = spread_trust(cut_lineage(seeds), host_links(rows))
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("rank")).otherwise(0.0))
    # Written first, so that Spark knows how many hosts are blocked when it joins the pages.
    blocked = written(ranks.groupBy("host").agg(of("trust").alias("trust"), of("distrust").alias("distrust"))
                      .where((F.col("distrust") > F.col("trust")) & (F.col("distrust") >= least_distrust))
                      .select("host", F.lit("block").alias("by_host")), "blocked-hosts")
    return judged.drop("html").join(blocked, "host", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("verdict", "by_host", F.lit("allow")).alias("verdict"))
