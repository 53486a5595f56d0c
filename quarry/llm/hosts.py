"""Judging page urls by rules, and hosts without a rule by whom they are linked to.

Rules name a host and the start of a path, and hold for subdomains too. Hosts are
seeds of distrust by their blocked pages, and of trust by their allowed pages and,
at a lower weight, those without a rule: a few blocked pages don't condemn a host.
Hosts and domains without pages count as one page where a rule holds for all of them.
Trust flows from its seeds along the edges between hosts (a personalised PageRank),
distrust against them, since whoever links to bad hosts is suspect. Pages without
a rule are blocked where their host's distrust makes up more than a threshold of both.

Edges are the hyperlinks from one host's pages to another host, and those both ways
between a host and the domain one label above it, with or without pages. The more names a domain has below it, the less they share through it.

Null urls and urls without ``://`` have an empty host and path and are judged
like any other host. Repeated rows are judged alike; extra columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import reliable_checkpoint


#: What a page without a rule adds to its host's trust; an allowed one adds 1.
UNRULED = 0.5


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for ``pattern``, a host followed by the start of a path."""

    verdict: str
    pattern: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.pattern.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)


def _lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url, empty where it has none."""
    parts = [F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2)]
    return _lower(parts[0]), parts[1]


def apply_rules(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """(page_id, host, path, rule, ruled): the longest rule that fits, and its verdict."""
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    longest = sorted(rules, key=lambda rule: -len(rule.pattern))
    pick = [F.coalesce(*(F.when(rule.fits(F.col("host"), F.col("path")), F.lit(getattr(rule, part)))
                         for rule in longest), F.lit(None).cast("string")) for part in ("pattern", "verdict")]
    return urls.withColumns({"rule": pick[0], "ruled": pick[1]})


def host_edges(pages: DataFrame) -> DataFrame:
    """(source, target, links) between hosts that have pages, those they link to, and the domains above."""
    page_host = split_url(F.col("url"))[0]
    hrefs = F.regexp_extract_all("html", F.lit(r"""(?i)<a\s[^>]*?href\s*=\s*["']?((?:[a-z]+:)?//[^"'\s>]+)"""), 1)
    links = (pages.select(page_host.alias("source"), F.explode(hrefs).alias("link"))
             .select("source", _lower(F.regexp_extract("link", "//([^/?#]*)", 1)).alias("target"))
             .filter("source != target").groupBy("source", "target").agg(F.count(F.lit(1)).cast("double").alias("links")))
    hosts = pages.select(page_host.alias("host")).unionByName(links.select(F.col("target").alias("host"))).distinct()
    return (links.unionByName(family_edges(hosts)).groupBy("source", "target").agg(F.sum("links").alias("links")))


def family_edges(hosts: DataFrame) -> DataFrame:
    """(source, target, links) both ways between each host or domain and the domain one label above it.

    Of n names below a domain, each has an edge of 1/n with it and one of 1 - 1/n with
    itself. Top-level domains and numeric addresses tie nobody.
    """
    labels = F.split("host", r"\.")
    names = (hosts.filter(~F.col("host").rlike(r"(^|\.)[\d:]+$"))
             .select(F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)),
                                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("name"))
             .distinct().withColumn("above", F.regexp_extract("name", r"^[^.]*\.(.+)$", 1)).filter("above LIKE '%.%'"))
    near = names.join(names.groupBy("above").agg((1 / F.count(F.lit(1))).alias("part")), "above")
    return near.select(F.explode(F.array(*(F.struct(F.col(a).alias("source"), F.col(b).alias("target"), links.alias("links"))
                                           for a, b, links in (("name", "above", F.col("part")), ("above", "name", F.col("part")),
                                                               ("name", "name", 1 - F.col("part"))))))
                       .alias("edge")).select("edge.*").filter("links > 0")


def propagate(seeds: DataFrame, edges: DataFrame, rounds: int = 12, follow: float = 0.85) -> DataFrame:
    """(host, kind, rank): personalised PageRank of every kind of seed.

    ``seeds`` has (host, kind, weight) and ``edges`` (kind, source, target, links).
    A host passes on ``follow`` of its rank, shared out by links; the rest goes to the seeds.
    """
    out = edges.groupBy("kind", "source").agg(F.sum("links").alias("all_links"))
    shares = reliable_checkpoint(edges.join(out, ["kind", "source"])
                                 .select("kind", "source", "target", (F.col("links") / F.col("all_links")).alias("share")))
    total = seeds.groupBy("kind").agg(F.sum("weight").alias("all"))
    start = reliable_checkpoint(seeds.join(total, "kind").select("host", "kind", (F.col("weight") / F.col("all")).alias("rank")))
    ranks = start
    for done in range(1, rounds + 1):
        moved = (ranks.withColumnRenamed("host", "source").join(shares, ["kind", "source"])
                 .select(F.col("target").alias("host"), "kind", (follow * F.col("rank") * F.col("share")).alias("rank")))
        jumps = start.select("host", "kind", ((1 - follow) * F.col("rank")).alias("rank"))
        ranks = moved.unionByName(jumps).groupBy("host", "kind").agg(F.sum("rank").alias("rank"))
        if done % 4 == 0 or done == rounds:
            ranks = reliable_checkpoint(ranks)
    return ranks


def judge_pages(pages: DataFrame, rules: list[Rule], threshold: float = 0.5) -> DataFrame:
    """(page_id, host, path, rule, verdict, distrust) of every page.

    ``distrust`` is the host's share of distrust in its trust and distrust.
    """
    judged = apply_rules(pages, rules)
    blocked = F.col("ruled") == "block"
    by_host = judged.groupBy("host").agg(
        F.sum(F.when(blocked, 0.0).when(F.col("ruled").isNull(), UNRULED).otherwise(1.0)).alias("trust"),
        F.sum(F.when(blocked, 1.0).otherwise(0.0)).alias("distrust"))
    edges = reliable_checkpoint(host_edges(pages))
    unseen = edges.select(F.col("target").alias("host")).distinct().join(by_host, "host", "left_anti")
    homes = apply_rules(unseen.select(F.lit(None).alias("page_id"), F.concat(F.lit("http://"), "host", F.lit("/")).alias("url")), rules)
    seeds = (by_host.unpivot("host", ["trust", "distrust"], "kind", "weight").filter("weight > 0")
             .unionByName(homes.filter("ruled IS NOT NULL").select(
                 "host", F.when(F.col("ruled") == "block", "distrust").otherwise("trust").alias("kind"), F.lit(1.0).alias("weight"))))
    both = edges.withColumn("kind", F.lit("trust")).unionByName(
        edges.select(F.col("target").alias("source"), F.col("source").alias("target"), "links", F.lit("distrust").alias("kind")))
    sizes = seeds.groupBy("kind").agg(F.sum("weight").alias("size"))
    ranks = propagate(seeds, both).join(sizes, "kind").withColumn("rank", F.col("rank") * F.col("size"))
    bad = F.sum(F.when(F.col("kind") == "distrust", F.col("rank")).otherwise(0.0))
    hosts = ranks.groupBy("host").agg((bad / F.sum("rank")).alias("distrust"))
    spread = F.when(F.col("distrust") > threshold, "block").otherwise("allow")
    return (judged.join(hosts, "host", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("ruled", spread).alias("verdict"), "distrust"))
