"""Allowing and blocking web addresses by host and path rules."""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
#: The rules travel to every executor, so their number is bounded (about 200 bytes each).
MAX_RULES = 1_000_000

ALLOW, BLOCK = "allow", "block"
SITE_RULES = [("net/", BLOCK), ("example.net/en/", ALLOW), ("example.com/de/", BLOCK), ("org/fr/", ALLOW)]


class RuleTrie:
    """Rules by reversed host labels, then by path segments.

    A node is ``(hosts, paths)``: the nodes of longer hosts by their next label, and the
    path node of rules for this host. A path node is ``(segments, ends)``: nodes by whole
    segment, and rules whose path ends here, by the beginning of the next segment.
    """

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self.root: tuple[dict, list] = ({}, [])
        for rule, verdict in rules:
            if verdict not in (ALLOW, BLOCK):
                raise ValueError(f"{rule}: {verdict} is neither {ALLOW} nor {BLOCK}")
            host, slash, path = rule.partition("/")
            hosts, node = self.root[0], self.root
            for label in reversed(host.translate(LOWER).split(".")):
                node = hosts.setdefault(label, ({}, []))
                hosts = node[0]
            if not node[1]:
                node[1].append(({}, {}))
            at = node[1][0]
            *whole, last = (slash + path).split("/")
            for segment in whole:
                at = at[0].setdefault(segment, ({}, {}))
            at[1][last] = (rule, verdict)

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest rule for a host and path: most host labels first, then the longest path."""
        best, node, segments = None, self.root, path.split("/")
        for label in reversed(host.split(".")):
            node = node[0].get(label)
            if node is None:
                break
            at = node[1][0] if node[1] else None
            for segment in segments:
                if at is None:
                    break
                fits = [start for start in at[1] if segment.startswith(start)]
                if fits:
                    best = at[1][max(fits, key=len)]
                at = at[0].get(segment)
        return best


def split_url(url: str | None) -> tuple[str, str]:
    """Host (after the first ``://``, ASCII letters lowered) and path; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(LOWER), slash + path


def judge_urls(url: Column, rules: list[tuple[str, str]], spark: SparkSession, default: str = ALLOW) -> Column:
    """Judge a column of addresses by ``(host/path, allow or block)`` rules.

    A rule holds for its host and all subdomains where the path starts with the rule's.
    Of several, the one with the most host labels wins, then the one with the longest
    path; without one the verdict is ``default``. Null addresses and those without
    ``://`` have an empty host and path. Returns a struct of host, path, rule and verdict.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} are sent to the executors")
    shared = spark.sparkContext.broadcast(RuleTrie(rules))

    def judge(urls: pd.Series) -> pd.DataFrame:
        trie, rows = shared.value, []
        for url in urls:
            host, path = split_url(url)
            rule, verdict = trie.match(host, path) or (None, default)
            rows.append((host, path, rule, verdict))
        return pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"], dtype=object)

    return F.pandas_udf(judge, "host string, path string, rule string, verdict string")(url)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return pages.select("page_id", judge_urls(F.col("url"), SITE_RULES, spark).alias("judged")).select("page_id", "judged.*")
