"""Which web pages to take, by rules and by the company that their hosts keep.

A rule allows or blocks a host with all its subdomains, under a path; the longest rule
that fits a page decides. Pages without a rule are judged by their host's place in the
link graph. Hosts with allowed pages are trusted seeds, and trust flows along links, as
in personalised PageRank. Hosts with blocked pages are the other seeds, and distrust
flows against the links: it tells how likely a walk from a host ends up at blocked
pages. A host is blocked if its distrust reaches ``MIN_DISTRUST`` and exceeds its trust.

Besides links, a host is tied to its parent domain where that is a host too.

Defined results: a null URL, or one without ``://``, has an empty host and path, fits no
rule and is allowed; null pages have no links; repeated rows are judged alike, and
repeated links count once a page; an empty table gives an empty result.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.rows import packed, quoted
from hirescope.session import cut_lineage, release

DAMPING = 0.85
MIN_DISTRUST = 0.3
#: Propagation ends once no score moves by this. As moves shrink by ``DAMPING`` a step, what
#: a score still lacks then is under six times as much.
TOLERANCE = 0.0005

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)<a\b[^>]*?\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]


def lowered(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def host_and_path(url: Column) -> tuple[Column, Column]:
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return lowered(host), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def ruling(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as (rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        value = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, value).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``a`` links to ``b`` on so many pages (``n``); ``pages`` has ``host`` and ``html``."""
    targets = F.array_distinct(F.regexp_extract_all(lowered(F.col("html")), F.lit(LINK), F.lit(1)))
    links = pages.select(F.col("host").alias("a"), F.explode(targets).alias("b"))
    return links.where("a <> '' AND a <> b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))


def parent_ties(hosts: DataFrame) -> DataFrame:
    """Ties between hosts and their parent domains, both ways, as links of one page."""
    parents = hosts.select(F.col("host").alias("a"), F.regexp_replace("host", r"^[^.]*\.", "").alias("b"))
    ties = parents.where("a <> b").join(hosts.select(F.col("host").alias("b")), "b")
    return ties.select("a", "b").union(ties.select("b", "a")).select("a", "b", F.lit(1).cast("long").alias("n"))


def propagate(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Scores of hosts (``kind``, ``host``, ``score``) that ``seeds`` of that form lead to."""
    degrees = links.groupBy("a").agg(F.sum("n").alias("all"))
    chances = links.join(degrees, "a").select("a", "b", (DAMPING * F.col("n") / F.col("all")).alias("p"))
    forward = chances.select(F.lit("trust").alias("kind"), F.col("a").alias("host"), F.col("b").alias("to"), "p")
    backward = chances.select(F.lit("distrust").alias("kind"), F.col("b").alias("host"), F.col("a").alias("to"), "p")
    ways = cut_lineage(forward.unionByName(backward))
    scores = seeds
    if ways.isEmpty():
        return scores
    while True:
        flow = ways.join(scores, ["kind", "host"]).select(
            "kind", F.col("to").alias("host"), (F.col("p") * F.col("score")).alias("score"), F.lit(0.0).alias("old")
        )
        start = seeds.select("kind", "host", "score", F.lit(0.0).alias("old"))
        old = scores.select("kind", "host", F.lit(0.0).alias("score"), F.col("score").alias("old"))
        following = cut_lineage(
            flow.union(start).union(old).groupBy("kind", "host").agg(F.sum("score").alias("score"), F.sum("old").alias("old"))
        )
        moved = following.agg(F.max(F.abs(F.col("score") - F.col("old")))).first()[0]
        if scores is not seeds:
            release(before)
        before, scores = following, following.select("kind", "host", "score")
        if (moved or 0) < TOLERANCE:
            return scores


def judge(pages: DataFrame, rules: list[Rule], url: str = "url", page: str = "html") -> DataFrame:
    """Each page as ``row`` with ``host``, ``path``, ``rule``, ``verdict`` and the host's scores."""
    host, path = host_and_path(quoted(url))
    links = cut_lineage(host_links(pages.select(host.alias("host"), quoted(page).alias("html"))))
    allowed = F.coalesce((ruling(host, path, rules)["verdict"] == "allow").cast("double"), F.lit(0.0))
    hosts = pages.select(host.alias("host"), allowed.alias("allowed")).unionByName(
        links.select(F.col("b").alias("host"), F.lit(0.0).alias("allowed"))
    )
    hosts = cut_lineage(hosts.where("host <> ''").groupBy("host").agg(F.max("allowed").alias("trust")))
    # A host is a seed of distrust if it is blocked as a whole and no part of it is allowed.
    whole = ruling(F.col("host"), F.lit("/"), rules)["verdict"]
    distrust = F.when((whole == "block") & (F.col("trust") == 0), 1.0).otherwise(0.0)
    seeds = hosts.select("host", "trust", distrust.alias("distrust"))
    seeds = seeds.unpivot("host", ["trust", "distrust"], "kind", "score").where("score > 0")
    links = links.unionByName(parent_ties(hosts))
    scores = propagate(seeds.select("kind", "host", "score"), links)
    by_host = scores.groupBy("host").agg(
        *[F.sum(F.when(F.col("kind") == k, F.col("score")).otherwise(0.0)).alias(k) for k in ("trust", "distrust")]
    )
    blocked = cut_lineage(by_host.where(f"distrust >= {MIN_DISTRUST} AND distrust > trust"))
    ruled = packed(pages, host=host, path=path, ruling=ruling(host, path, rules))
    by_links = F.when(F.col("distrust").isNotNull(), "block").otherwise("allow")
    return ruled.join(blocked, "host", "left").select(
        "row", "host", "path", "ruling.rule", F.coalesce("ruling.verdict", by_links).alias("verdict"), "trust", "distrust"
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page of the folder; trust and distrust are given for bad hosts."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return judge(pages, RULES).select(
        "row.page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )
