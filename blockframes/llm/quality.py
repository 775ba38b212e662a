"""Quality classifier learned from trusted good documents and unlabelled text.

A document is described by how its bytes look, not by its vocabulary: the
frequencies of triples of character classes (upper case, lower case, digits,
blanks, sentence marks, symbols and so on), how often a word repeats the one
before it or one shortly before, and a few lengths. A linear classifier is
fitted with the positive-unlabelled risk of :mod:`.positive_unlabelled` on a
bounded sample; then every whole text is scored in Arrow batches.

Null and empty texts are described by zeros and get a score like any other.
Rows with a null label or a null ``doc_id`` are not learned from. Repeated
label rows count as often as they occur. Without any usable label every
document scores 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .positive_unlabelled import LinearModel, train
from .text_arrays import SpanHasher, is_space, lower, runs, slices, text_bytes

#: Rows of each kind (trusted, unlabelled) that training reads, about.
SAMPLE_ROWS = 8000
#: A document is kept from this score on.
KEEP = 0.7

CLASSES = 9
LOOK_BACK = (1, 2, 3, 5, 8)
WIDTH = CLASSES ** 3 + len(LOOK_BACK) + 3


def _classes() -> np.ndarray:
    """A class per byte: control, blank, digit, upper, lower, sentence mark, symbol, bracket, other."""
    c = np.full(256, 6, np.int64)
    c[:0x20] = 0
    c[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = 1
    c[0x30:0x3A], c[0x41:0x5B], c[0x61:0x7B], c[0x80:] = 2, 3, 4, 8
    c[[ord(x) for x in ".,;:'-"]] = 5
    c[[ord(x) for x in "()[]{}<>|/\\\""]] = 7
    return c


def describe(column: pa.Array, hasher: SpanHasher) -> np.ndarray:
    """One row of ``WIDTH`` features per text."""
    out = np.zeros((len(column), WIDTH), np.float32)
    triples = CLASSES ** 3
    data, offsets = text_bytes(column)
    n = np.diff(offsets)
    if len(data) > 2:
        c = _classes()[data]
        row = np.repeat(np.arange(len(n)), n)
        code = row[2:] * triples + (c[:-2] * CLASSES + c[1:-1]) * CLASSES + c[2:]
        code = code[row[2:] == row[:-2]]
        out[:, :triples] = np.bincount(code, minlength=len(n) * triples).reshape(len(n), triples)
        out[:, :triples] /= np.maximum(n - 2, 1)[:, None]
    starts, ends, at = runs(~is_space(data), offsets)
    words = np.diff(at)
    hasher.read(lower(data))
    h, of = hasher.spans(starts, ends), np.repeat(np.arange(len(n)), words)
    for k, back in enumerate(LOOK_BACK):
        same = of[back:][(h[back:] == h[:-back]) & (of[back:] == of[:-back])]
        out[:, triples + k] = np.bincount(same, minlength=len(n)) / np.maximum(words, 1)
    out[:, -3] = np.log1p(n) / 10
    out[:, -2] = n / np.maximum(words, 1) / 100
    out[:, -1] = words == 0
    return np.sqrt(out)


def features(text: Column) -> Column:
    """The features of ``text`` as packed 32-bit floats."""

    @F.arrow_udf("binary")
    def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = SpanHasher()
        for column in batches:
            yield pa.array([row.tobytes() for a, b in slices(column) for row in describe(column[a:b], hasher)],
                           pa.binary())

    return packed(text)


def score(text: Column, model: LinearModel) -> Column:
    """The score of each ``text``, 0 (poor) to 1 (good)."""

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = SpanHasher()
        for column in batches:
            parts = [model.score(describe(column[a:b], hasher)) for a, b in slices(column)]
            yield pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return scored(text)


def part(doc_id: str, parts: int) -> Column:
    """The number of the part, 0 to ``parts - 1``, that a document belongs to; null ids are in part 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(0)) % parts


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
                  prior: float | None = None) -> LinearModel:
    """Fit on about ``sample_rows`` trusted documents (label 1) and as many unlabelled ones.

    ``labels`` has ``doc_id`` and ``quality``. ``prior`` is the share of good
    documents; by default it is estimated as the share of 1 among the labels.
    Which documents are sampled depends on their ids alone.
    """
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    seen = known.agg(F.sum((F.col("quality") == 1).cast("long")), F.count("*")).first()
    good, labelled = seen[0] or 0, seen[1]
    if not labelled:
        return train(np.zeros((0, WIDTH)), np.zeros((0, WIDTH)), 0.5)
    total = docs.count()
    draw = F.abs(F.xxhash64("doc_id", F.lit("sample"))) / F.lit(float(2 ** 63))
    trusted = known.where((F.col("quality") == 1) & (draw < sample_rows / max(good, 1))).dropDuplicates(["doc_id"])
    both = (docs.select("doc_id", "text").join(F.broadcast(trusted.select("doc_id", F.lit(1).alias("trusted"))), "doc_id", "left")
            .withColumn("drawn", F.coalesce(1 - draw < sample_rows / max(total, 1), F.lit(False)))
            .where("trusted = 1 or drawn")
            .select(F.coalesce("trusted", F.lit(0)).alias("trusted"), "drawn", "doc_id",
                    features(F.col("text")).alias("x"))
            .dropDuplicates(["doc_id"]).toArrow())
    x = np.frombuffer(b"".join(both["x"].to_pylist()), np.float32).reshape(-1, WIDTH)
    return train(x[both["trusted"].to_numpy() == 1], x[both["drawn"].to_numpy()],
                 good / labelled if prior is None else prior)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents of a folder for quality.

    Labels are learned from three quarters of the documents; ``held_out`` marks
    the last quarter, on which the classifier can be judged.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = part("doc_id", 4) == 2
    model = learn_quality(docs.where(~held_out), labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= KEEP).cast("int")))
