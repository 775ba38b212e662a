"""Allowing and blocking urls by the longest matching host and path rule.

A rule such as ``example.com/en/`` fits its host and all subdomains, for urls
whose path starts with the rule's path. All rules stand in one broadcast trie:
first over the host's labels from right to left, then over the segments of the
path. A url walks down once and meets every rule that fits; the longest rule
decides, whether it allows or blocks.

The host is what stands between the first ``://`` and the next ``/``, ``?`` or
``#``, with A-Z in lower case; the path goes on up to ``?`` or ``#``. A null url
and one without ``://`` have an empty host and path, which no rule fits.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rules that a trie takes at most: it is held by every executor.
MOST_RULES = 1_000_000

ALLOW, BLOCK = "allow", "block"


def new_node() -> dict:
    """A trie node, in plain data so that it can be broadcast to executors.

    ``next`` leads on by label or segment, and ``path`` to the paths below a
    host. ``ends`` holds the rules that end here: the start that the next
    segment must have (empty after a closing slash), the rule and its verdict.
    """
    return {"next": {}, "path": None, "ends": {}}


def add_rule(trie: dict, rule: str, verdict: str) -> None:
    host, slash, path = rule.partition("/")
    if not host or not slash or verdict not in (ALLOW, BLOCK):
        raise ValueError(f"not a rule: {rule!r}, {verdict!r}")
    for label in reversed(host.lower().split(".")):
        trie = trie["next"].setdefault(label, new_node())
    trie["path"] = node = trie["path"] or new_node()
    *segments, last = path.split("/")
    for segment in segments:
        node = node["next"].setdefault(segment, new_node())
    if node["ends"].setdefault(last, (rule, verdict)) != (rule, verdict):
        raise ValueError(f"two verdicts for {rule!r}")


def longest_rule(trie: dict, host: str, path: str) -> tuple[str | None, str | None]:
    """The text and verdict of the longest rule that fits, or two nulls."""
    best = (None, None)
    if not path.startswith("/"):
        return best
    segments = path[1:].split("/")
    for label in reversed(host.split(".")):
        trie = trie["next"].get(label)
        if trie is None:
            break
        node = trie["path"]
        for segment in segments:
            if node is None:
                break
            for start, end in node["ends"].items():
                if segment.startswith(start) and len(end[0]) >= len(best[0] or ""):
                    best = end
            node = node["next"].get(segment)
    return best


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], otherwise: str = ALLOW) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each page.

    ``rules`` are pairs of a rule and ``allow`` or ``block``. Pages that no rule
    fits get the verdict ``otherwise`` and a null rule.
    """
    trie = new_node()
    for n, (rule, verdict) in enumerate(rules, 1):
        if n > MOST_RULES:
            raise ValueError(f"more than {MOST_RULES} rules; judge the pages by a part of the rules at a time")
        add_rule(trie, rule, verdict)
    shared = pages.sparkSession.sparkContext.broadcast(trie)

    @F.arrow_udf("struct<rule:string,verdict:string>")
    def judged(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        found = [longest_rule(shared.value, host, path) for host, path in zip(hosts.to_pylist(), paths.to_pylist())]
        return pa.StructArray.from_arrays([pa.array([x[k] for x in found], pa.string()) for k in (0, 1)], ["rule", "verdict"])

    def part(n: int) -> Column:
        return F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))

    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (pages.select("page_id", F.translate(part(1), capitals, capitals.lower()).alias("host"), part(2).alias("path"))
            .withColumn("found", judged("host", "path"))
            .select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", F.lit(otherwise)).alias("verdict")))


#: English pages of one site are wanted only from its main host; Spanish and French ones of .net sites are not.
SITE_RULES = (("com/", ALLOW), ("example.com/en/", BLOCK), ("www.example.com/en/", ALLOW), ("net/es/", BLOCK), ("net/fr/", BLOCK))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the url of every page of a folder by the site rules."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url"), SITE_RULES)
