"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed triples of bytes of its lower-case words, word
ends included. Counts grow with their logarithm, are weighted by how few
documents have the triple (over all documents learned from), and scaled to
length one. Each language is described by a few centroids, since texts of one
language differ by topic and form; a text takes the language of the centroid
with the largest cosine. A text farther from its centroid than nearly all texts
learned from is an outlier: noise, or a language that was never seen.

Null texts and texts without a letter have no language, `und`, and score 0.
Texts of letters without any known triple get the most frequent language.
Rows with a null language are not learned from; repeated rows count as often as
they occur. Without any known language every text is `und`.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .quality import part
from .text_arrays import text_bytes

UNKNOWN = "und"
#: Hashed triples that a vector tells apart. A language takes 4 bytes of each for every centroid.
BUCKETS = 1 << 13
#: Texts described at once, and bytes of text read at once, so that one long text needs no more memory.
TEXTS, PIECE = 128, 1 << 20
#: Documents of each language that its centroids are made from, about.
SAMPLE_ROWS = 1500
CENTROIDS = 4
#: Share of the sampled texts of a centroid that are no outliers.
INLIERS = 0.995


class LanguageModel(NamedTuple):
    """``weights`` per triple; a language, a unit vector and the smallest usual cosine per centroid."""

    weights: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    reach: np.ndarray


def _is_letter() -> np.ndarray:
    letter = np.zeros(256, bool)
    letter[0x61:0x7B] = letter[0x80:] = True
    return letter


def triple_counts(column: pa.Array) -> Iterator[np.ndarray]:
    """``BUCKETS`` counts for each text of ``column``, at most ``TEXTS`` rows at a time."""
    data, offsets = text_bytes(column)
    letter = _is_letter()
    for first in range(0, len(column), TEXTS):
        ends = offsets[first:first + TEXTS + 1]
        n = len(ends) - 1
        out = np.zeros(n * BUCKETS, np.float32)
        for a in range(int(ends[0]), int(ends[-1]), PIECE):
            piece = data[a:min(a + PIECE + 2, ends[-1])]
            row = np.repeat(np.arange(n), np.diff(np.clip(ends, a, a + len(piece))))
            known = letter[piece]
            code = np.where(known, piece, 0x20).astype(np.uint32)
            code = (code[:-2] << 16) | (code[1:-1] << 8) | code[2:]
            use = known[1:-1] & (row[2:] == row[:-2])
            bucket = (code[use] * np.uint32(2654435761)) >> np.uint32(32 - 13)
            out += np.bincount(row[:-2][use] * BUCKETS + bucket, minlength=len(out))
        yield out.reshape(n, BUCKETS)


def padded(text: Column) -> Column:
    """``text`` in lower case with a blank at both ends, so that the first and last word have ends."""
    return F.concat(F.lit(" "), F.lower(text), F.lit(" "))


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.sqrt(np.einsum("ij,ij->i", x, x)), 1e-12)[:, None]


def vectors(column: pa.Array, weights: np.ndarray) -> Iterator[np.ndarray]:
    for counts in triple_counts(column):
        yield unit(np.log1p(counts) * weights)


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many rows of ``docs`` each triple occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for counts in triple_counts(batch["text"]):
                total += (counts > 0).sum(axis=0)
        have = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(have), pa.array(total[have])], ["bucket", "n"])

    found = (docs.select(padded(F.col("text")).alias("text")).mapInArrow(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(BUCKETS, np.int64)
    out[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return out


def clusters(x: np.ndarray, k: int, rounds: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """At most ``k`` unit centroids of the unit vectors ``x``, and the cosine that ``INLIERS`` of each one's rows reach."""
    centres = unit(x.mean(axis=0, keepdims=True))
    while len(centres) < k:
        near = (x @ centres.T).max(axis=1)
        if near.min() > 1 - 1e-6:
            break
        centres = np.vstack([centres, x[near.argmin()]])
    for _ in range(rounds):
        own = (x @ centres.T).argmax(axis=1)
        centres = unit(np.vstack([x[own == c].sum(axis=0) for c in np.unique(own)]))
    near = x @ centres.T
    own = near.argmax(axis=1)
    kept = np.unique(own)
    return centres[kept], np.array([np.quantile(near[own == c, c], 1 - INLIERS) for c in kept])


def learn_languages(docs: DataFrame, sample_rows: int = SAMPLE_ROWS, centroids: int = CENTROIDS) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of ``docs``.

    Weights count all rows. Centroids come from about ``sample_rows`` rows of each
    language, chosen by a hash of ``doc_id``; each language is clustered in one task.
    """
    docs = docs.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel(np.ones(BUCKETS, np.float32), [], np.zeros((0, BUCKETS), np.float32), np.zeros(0))
    weights = np.log((1 + sum(sizes.values())) / (1 + document_frequencies(docs))).astype(np.float32)
    draw = F.abs(F.xxhash64("doc_id", F.lit("languages"))) / F.lit(float(2 ** 63))
    share = docs.sparkSession.createDataFrame([(k, sample_rows / n) for k, n in sizes.items()], "lang string, share double")

    @F.arrow_udf("binary")
    def described(column: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for block in vectors(column, weights) for row in block], pa.binary())

    def centres(key: tuple, rows: pa.Table) -> pa.Table:
        # Sorted, so that the centroids do not depend on the order of the shuffle.
        x = np.frombuffer(b"".join(sorted(rows["x"].to_pylist())), np.float32).reshape(-1, BUCKETS)
        found, reach = clusters(x, centroids)
        return pa.table({"lang": pa.array([key[0].as_py()] * len(found), pa.string()), "reach": pa.array(reach, pa.float64()),
                         "centre": pa.array([c.astype(np.float32).tobytes() for c in found], pa.binary())})

    sampled = (docs.join(F.broadcast(share), "lang").where(F.coalesce(draw, F.lit(0.0)) < F.col("share"))
               .select("lang", described(padded(F.col("text"))).alias("x")))
    found = sampled.groupBy("lang").applyInArrow(centres, "lang string, reach double, centre binary").collect()
    found.sort(key=lambda r: (-sizes[r["lang"]], r["lang"], bytes(r["centre"])))
    matrix = np.frombuffer(b"".join(bytes(r["centre"]) for r in found), np.float32).reshape(-1, BUCKETS)
    return LanguageModel(weights, [r["lang"] for r in found], matrix, np.array([r["reach"] for r in found]))


def language(text: Column, model: LanguageModel) -> Column:
    """``lang``, ``score`` (the cosine, 0 to 1) and ``outlier`` of each text, as a struct."""
    kind = "struct<lang: string, score: double, outlier: boolean>"

    @F.arrow_udf(kind)
    def nearest(column: pa.Array) -> pa.Array:
        near = [block @ model.centroids.T for block in vectors(column, model.weights)]
        near = np.vstack(near) if near else np.zeros((0, len(model.languages)), np.float32)
        best = near.argmax(axis=1)
        score = np.clip(near[np.arange(len(near)), best].astype(np.float64), 0, 1)
        return pa.StructArray.from_arrays([pa.array(model.languages, pa.string()).take(pa.array(best)), pa.array(score),
                                           pa.array(score < model.reach[best])], ["lang", "score", "outlier"])

    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("outlier")).cast(kind)
    if not model.languages:
        return nothing
    return F.when(text.rlike(r"\p{L}"), nearest(padded(text))).otherwise(nothing)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document of a folder.

    Learned from four fifths of the documents; ``held_out`` marks the last fifth,
    on which the answers can be judged.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = part("doc_id", 5) == 0
    model = learn_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.outlier"))
