import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from blockframes.llm import document_tree as tree
from blockframes.llm import url_filter as urls
from blockframes.llm.text_arrays import SpanHasher

from .rows import documents, odd_rows, prose

RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("a.org/x", "block"), ("a.org/x/y/", "allow")]


def by_all_rules(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(rule), rule, verdict) for rule, verdict in RULES for h, p in [rule.split("/", 1)]
            if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    return host, path, *(max(fits)[1:] if fits else (None, "allow"))


def test_verdicts_match_a_scan_of_all_rules(spark):
    hosts = ["example.com", "WWW.Example.com", "m.www.example.com", "notexample.com", "com", "a.org", "b.a.org", "a.org.", "a.org:80", ""]
    paths = ["", "/", "/en", "/en/", "/en/a/b", "/x", "/xy/z", "/x/y", "/x/y/z", "/X", "?q=/en/", "#/en/", "/en/?a=http://b.net/x"]
    given = [f"https://{h}{p}" for h in hosts for p in paths] + [None, "", "example.com/en/", "://", "a\nb://a.org/x\ny"]
    pages = spark.createDataFrame(list(enumerate(given)), "page_id long, url string").withColumn("host", F.lit("clash"))
    found = {r.page_id: tuple(r)[1:] for r in urls.judge_urls(pages, RULES).collect()}
    assert found == {k: by_all_rules(url) for k, url in enumerate(given)}


def test_bad_rules_are_refused(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert urls.judge_urls(pages, []).count() == 0
    for rules in ([("com/", "allow"), ("com/", "block")], [("com", "allow")], [("com/", "maybe")]):
        with pytest.raises(ValueError):
            urls.judge_urls(pages, rules)


def test_fingerprints_are_equal_only_for_equal_texts():
    texts = [t for _, t in odd_rows()] + ["a b", "a  b", "a\nb", "a\n\nb", " a b", "a b "]
    alone = [tree.fingerprints(pa.array([t], pa.string()), SpanHasher())[0].as_py() for t in texts]
    together = tree.fingerprints(pa.array(texts, pa.string()), SpanHasher()).to_pylist()
    assert alone == together
    assert len(set(together)) == len({t or "" for t in texts})


def test_likeness_follows_edits(spark):
    text = "\n\n".join(prose(k, 120) for k in range(5))
    cases = [("same", text, text), ("half", text, text[:len(text) // 2] + prose(77, 300)), ("tail", text, text + " more"),
             ("other", text, prose(99, 600)), ("empty", "", None), ("gone", text, "")]
    texts = spark.createDataFrame([(k, a, b, b) for k, (_, a, b) in enumerate(cases)], "doc_id long, text string, edited string, other string")
    near = {cases[r.doc_id][0]: r.near_edited for r in tree.edit_report(texts).collect()}
    assert near["same"] == near["empty"] == 1 and near["other"] < 0.1 and near["gone"] == 0
    assert 0.35 < near["half"] < 0.65 and near["tail"] > 0.95
    assert documents(spark, []).select(tree.fingerprint(F.col("text"))).count() == 0


def test_edits_lead_from_one_text_to_the_other(spark):
    draw = random.Random(1)
    sections = ["\n".join(prose(k * 9 + j, 30) for j in range(4)) for k in range(12)]
    text = "\n\n".join(sections)
    moved = "\n\n".join(sections[3:] + sections[:3])
    cases = [(text, text), (text, ""), (text, None), ("a b", "a  b"), (text, moved), (text, text + " more"), ("same " * 300, "same " * 200),
             (text, text.replace(" ba", " new", 3)), (text, "\n\n".join(sections[:5] + [prose(999, 50)] + sections[5:]))]
    for _ in range(20):
        words = text.split(" ")
        for _ in range(draw.randrange(1, 6)):
            at = draw.randrange(len(words))
            words[at:at + draw.randrange(4)] = prose(draw.randrange(999), draw.randrange(1, 5)).split(" ")
        cases.append((text, " ".join(words)))
    texts = spark.createDataFrame([(k, *c) for k, c in enumerate(cases)], "doc_id long, a string, b string")
    found = texts.select("doc_id", tree.pieces(F.col("a")).alias("a"), tree.pieces(F.col("b")).alias("b"),
                         tree.edits(tree.fingerprint(F.col("a")), tree.fingerprint(F.col("b"))).alias("edits")).collect()
    for r in found:
        ours, theirs = r.a or [], r.b or []
        out, at = [], 0
        for e in r.edits:
            out += ours[at:e.first] + theirs[e.other_first:e.other_end]
            at = e.end
        assert ["".join(ours), "".join(theirs)] == [t or "" for t in cases[r.doc_id]]
        assert "".join(out + ours[at:]) == (cases[r.doc_id][1] or "")
        if r.doc_id >= 9:
            assert sum(e.end - e.first for e in r.edits) <= 30 < len(ours) / 3
    assert found[0].edits == [] and len(found[8].edits) == 1 and found[8].edits[0].first == found[8].edits[0].end
