import hashlib
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from blockframes.llm import repeated_text as rt

from .rows import documents, odd_rows, prose


def cut_by_hand(texts, width):
    """Size, removed bytes, removed runs and the rest of each text, from all windows."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[k:k + width] for t in data for k in range(len(t) - width + 1))
    out = []
    for t in data:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - width + 1):
            if seen[t[k:k + width]] > 1:
                gone[k:k + width] = True
        spans = np.count_nonzero(gone & ~np.r_[False, gone[:-1]]) if len(t) else 0
        out.append((len(t), int(gone.sum()), spans, hashlib.sha256(np.frombuffer(t, np.uint8)[~gone].tobytes()).hexdigest()))
    return out


def test_removed_bytes_match_all_windows(spark):
    shared, width = prose(50, 60), 100
    rows = odd_rows()[:-3] + [
        (20, prose(51, 50) + " " + shared + " " + prose(52, 50)), (21, shared + prose(53, 9)), (22, prose(54, 9) + shared[:120]),
        (23, shared[5:110] + prose(55, 30) + shared[-104:]), (24, shared[:99] + "?" + prose(56, 30)), (25, "ab" * 120),
        (26, "x" * 101), (27, prose(57, 40) + "\n" + prose(57, 40)), (28, "한국어" * 40 + shared), (29, "국어한" * 39)]
    docs = documents(spark, rows)
    ranges = rt.repeated_ranges(docs, width)
    found = (docs.withColumn("ref", rt.reference()).join(ranges, "ref", "left")
             .select(rt.cut(F.col("text"), F.col("ranges")).alias("c"))
             .select("c.n_bytes", "c.n_removed", "c.n_spans", F.sha2("c.kept", 256)).collect())
    assert sorted(map(tuple, found)) == sorted(cut_by_hand([r[1] for r in rows], width))


def words_cut_by_hand(texts, width):
    """Each text without the words, and the space between them, of all repeated runs of ``width`` words."""
    data = [(t or "").encode() for t in texts]
    spans = [[m.span() for m in re.finditer(rb"[^ \t-\r]+", t)] for t in data]
    runs = [[(s[k][0], s[k + width - 1][1]) for k in range(len(s) - width + 1)] for s in spans]
    seen = Counter(t[a:b] for t, r in zip(data, runs) for a, b in r)
    out = []
    for t, r in zip(data, runs):
        gone = np.zeros(len(t), bool)
        for a, b in r:
            if seen[t[a:b]] > 1:
                gone[a:b] = True
        out.append(np.frombuffer(t, np.uint8)[~gone].tobytes().decode())
    return out


def test_removed_words_match_all_runs_of_words(spark):
    shared, other, short = prose(50, 51), prose(49, 40), " ".join("abcdefghijklmnopqrstuvwxyz"[k * k % 26] for k in range(51))
    first50 = shared.rsplit(" ", 1)[0]
    rows = odd_rows() + [
        (20, f"{prose(51, 50)} {shared} {prose(52, 50)}"), (21, f"{shared}\n{prose(53, 9)}"), (22, f"{prose(54, 60)} {first50} x"),
        # Two repeated passages of 40 words side by side are not one of 80.
        (23, f"{other} {prose(48, 40)}"), (24, f"{prose(55, 9)} {other}"), (25, f"{prose(48, 40)} {prose(56, 9)}"),
        (26, f"{prose(57, 9)} {short}"), (27, f"{short} {prose(58, 9)}"), (28, shared.replace(" ", "  ", 1)), (29, "a b " * 40)]
    found = rt.cut_repeats(documents(spark, rows), 51, words=True).select(F.coalesce("text", F.lit(""))).collect()
    expected = words_cut_by_hand([r[1] for r in rows], 51)
    assert sorted(r[0] for r in found) == sorted(expected)
    assert expected[-10:-4] == [f"{prose(51, 50)}  {prose(52, 50)}", f"\n{prose(53, 9)}", *(r[1] for r in rows[-8:-4])]
    assert expected[-4:-2] == [f"{prose(57, 9)} ", f" {prose(58, 9)}"]


def test_texts_stay_valid_and_columns_unchanged(spark):
    rows = [(1, "é" * 80 + "a"), (2, "b" + "é" * 80), (3, prose(1, 5)), (4, None)]
    docs = documents(spark, rows)
    cut = rt.cut_repeats(docs, 100)
    assert cut.columns == docs.columns
    assert sorted((r.doc_id, r.text, r.row) for r in cut.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "row").collect()) == [
        (1, "a", "row 1"), (2, "b", "row 2"), (3, prose(1, 5), "row 3"), (4, "", "row 4")]


def test_empty_table(spark):
    assert rt.cut_repeats(documents(spark, []), 100).count() == 0
