"""Allow and block rules for URLs, held in a trie that every task gets a copy of."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.texts import ascii_lower, session_for_text, text_of

MOST_RULES = 1_000_000


class UrlRule(NamedTuple):
    """``verdict`` for all URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass
class _Node:
    children: dict[str, _Node] = field(default_factory=dict)
    paths: _Node | None = None
    #: By the beginning of the next path segment; None: the path may end here.
    rules: dict[str | None, tuple[str, str]] = field(default_factory=dict)


def build_trie(rules: list[UrlRule]) -> _Node:
    """Reversed host labels first, then whole path segments, then the begun segment."""
    if len(rules) > MOST_RULES:
        raise ValueError(f"{len(rules)} rules; each task holds them all, so {MOST_RULES} is the most")
    root = _Node()
    for rule in rules:
        node = root
        for label in reversed(rule.host.split(".")):
            node = node.children.setdefault(label, _Node())
        node.paths = node = node.paths or _Node()
        *whole, begun = rule.path.split("/")[1:] or [None]
        for segment in whole:
            node = node.children.setdefault(segment, _Node())
        node.rules[begun] = (rule.host + rule.path, rule.verdict)
    return root


def longest_match(trie: _Node, host: str, path: str) -> tuple[str, str] | None:
    """The rule with the most host labels that fits; among those, the one with the longest path."""
    found, node = None, trie
    for label in reversed(host.split(".")):
        node = node.children.get(label)
        if node is None:
            break
        found = (node.paths and _longest_path(node.paths, path)) or found
    return found


def _longest_path(node: _Node, path: str) -> tuple[str, str] | None:
    found = node.rules.get(None)
    for segment in path.split("/")[1:]:
        fits = [begun for begun in node.rules if begun is not None and segment.startswith(begun)] if node.rules else []
        found = node.rules[max(fits, key=len)] if fits else found
        node = node.children.get(segment)
        if node is None:
            break
    return found


def filter_urls(pages: DataFrame, rules: list[UrlRule], otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` for its column ``url``.

    ``host`` is what stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in
    lower case and any port kept; ``path`` follows up to ``?`` or ``#``. Both are empty if the
    url is null or has no ``://``. ``rule`` names the longest rule that fits, as host and
    path, or is null; then the verdict is ``otherwise``. Earlier columns of these names
    are replaced; all other columns and repeated rows stay.
    """
    spark = session_for_text(pages.sparkSession)
    build_trie(rules)  # a faulty list fails here, not in a task
    shared = spark.sparkContext.broadcast([tuple(rule) for rule in rules])

    @F.pandas_udf("rule string, verdict string")
    def judge(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        trie = build_trie([UrlRule(*rule) for rule in shared.value])
        for hosts, paths in parts:
            found = [longest_match(trie, host, path) or (None, otherwise) for host, path in zip(hosts, paths, strict=True)]
            yield pd.DataFrame(found, columns=["rule", "verdict"])

    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    url = text_of("url")
    host = ascii_lower(F.regexp_extract(url, r"://([^/?#]*)", 1))
    path = F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1)
    judged = pages.select(*own, host.alias("host"), path.alias("path")).withColumn("judged", judge("host", "path"))
    return judged.select(*own, "host", "path", "judged.rule", "judged.verdict")
