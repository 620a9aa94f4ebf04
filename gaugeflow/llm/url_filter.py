"""Allow or block web addresses by host and path rules.

Rules form a trie: reversed host labels lead to a node, and path segments lead
on from there. A url walks the trie once, so the cost does not depend on the
number of rules, and the longest rule on its way decides. The trie travels to
the tasks with the function; its size is that of the rule list.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rules that a broadcast trie may hold: at most some hundred MB.
MAX_RULES = 1_000_000


class UrlRule(NamedTuple):
    """``host`` with all its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    allow: bool


def url_host(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class UrlTrie:
    """A trie over reversed host labels and, below each host, path segments.

    Inner nodes are dictionaries. A rule's last segment may be only the start
    of a url's segment; such endings hang below the whole segments before them.
    """

    def __init__(self, rules: Iterable[UrlRule]):
        self.hosts: dict = {}
        for n, rule in enumerate(rules):
            if n >= MAX_RULES:
                raise ValueError(f"more than {MAX_RULES} rules")
            node = self.hosts
            for label in reversed(rule.host.split(".")):
                node = node.setdefault(label, {})
            *whole, last = rule.path.split("/")
            place = node.setdefault("", {"ends": {}, "next": {}})  # no label is empty
            for segment in whole:
                place = place["next"].setdefault(segment, {"ends": {}, "next": {}})
            place["ends"][last] = rule

    def match(self, host: str, path: str) -> UrlRule | None:
        """The longest rule that fits: the most host labels, then the longest path."""
        best, node = None, self.hosts
        for label in reversed(host.split(".")):
            node = node.get(label) if label else None
            if node is None:
                break
            if "" in node:
                best = self._path(node[""], path) or best
        return best

    @staticmethod
    def _path(place: dict, path: str) -> UrlRule | None:
        best = None
        for segment in path.split("/"):
            ends = place["ends"]
            if ends:
                best = next((ends[segment[:k]] for k in range(len(segment), -1, -1) if segment[:k] in ends), best)
            place = place["next"].get(segment)
            if place is None:
                break
        return best


def judge_urls(pages: DataFrame, rules: Iterable[UrlRule], key: str = "page_id", url: str = "url", default_allow: bool = True) -> DataFrame:
    """``<key>, host, path, rule, verdict`` of every row.

    ``rule`` is the deciding rule's host and path in one string, null where
    none fits and ``default_allow`` decides. A null url, or one without
    ``://``, has an empty host and path and fits no rule.
    """
    trie, default = UrlTrie(rules), "allow" if default_allow else "block"

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [trie.match(h, p) for h, p in zip(hosts, paths, strict=True)]
        rule = [r and r.host + r.path for r in found]
        verdict = [default if r is None else "allow" if r.allow else "block" for r in found]
        return pd.DataFrame({"rule": pd.Series(rule, dtype=object), "verdict": verdict})

    rows = pages.select(F.col(key).alias("key"), url_host(url).alias("host"), url_path(url).alias("path"))
    rows = rows.withColumn("judged", judge("host", "path"))
    return rows.select(F.col("key").alias(key), "host", "path", "judged.rule", "judged.verdict")
