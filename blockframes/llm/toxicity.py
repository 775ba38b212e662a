"""Toxicity classifier learned from confirmed toxic documents and unlabelled text.

A document is described by which words and which beginnings of words it has,
in lower case. Training counts, over a bounded sample, how many toxic and how
many unlabelled documents have each of them, keeps those that speak most for
toxicity, and fits a linear classifier on their presence with the
positive-unlabelled risk of :mod:`.positive_unlabelled`. Presence does not
fade in a long text, so one insult weighs the same on page one and page ninety.

Null and empty texts have no words and get the lowest score of a text without
hits. Rows with a null label or a null ``doc_id`` are not learned from. Without
any usable label every document scores 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .positive_unlabelled import LinearModel, train
from .quality import part
from .text_arrays import SpanHasher, lower, runs, slices, text_bytes

#: Rows of each kind (toxic, unlabelled) that training reads, about.
SAMPLE_ROWS = 8000
#: Words and beginnings of words that the classifier knows at most.
TERMS = 400
#: A term is a candidate if at least this share of the toxic sample has it.
LEAST_SHARE = 0.002
#: Beginnings of words, in bytes of UTF-8.
BEGINNINGS = (3, 4, 5, 6, 7, 8, 9)
#: Strength of the pull of weights to zero; many terms are accidents of the sample.
DECAY = 0.02
#: A document counts as toxic from this score on.
TOXIC = 0.5


class ToxicityModel(NamedTuple):
    terms: np.ndarray
    linear: LinearModel


def _letters(data: np.ndarray) -> np.ndarray:
    return ((data >= 0x61) & (data <= 0x7A)) | (data >= 0x80)


def _lower(data: np.ndarray) -> np.ndarray:
    """Lower case for A-Z and, after their lead byte 0xC3, for the accented Latin capitals."""
    data = lower(data)
    accented = np.zeros(len(data), bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    return np.where(accented, data | 0x20, data)


def terms(column: pa.Array, hasher: SpanHasher) -> tuple[np.ndarray, np.ndarray]:
    """Row number and term of every word and beginning of a word, with repeats.

    A term is the 64-bit hash of its bytes; a whole word is the same term as that beginning of a longer one.
    """
    data, offsets = text_bytes(column)
    data = _lower(data)
    starts, ends, at = runs(_letters(data), offsets)
    hasher.read(data)
    row = np.repeat(np.arange(len(column)), np.diff(at))
    rows, hashes = [row], [hasher.spans(starts, ends)]
    for n in BEGINNINGS:
        long = ends - starts > n
        rows.append(row[long])
        hashes.append(hasher.spans(starts[long], starts[long] + n))
    return np.concatenate(rows), np.concatenate(hashes).view(np.int64)


def presence(column: pa.Array, known: np.ndarray, hasher: SpanHasher) -> np.ndarray:
    """A 0/1 matrix: which of the sorted ``known`` terms each text has."""
    out = np.zeros((len(column), len(known)), np.float32)
    if len(known):
        row, term = terms(column, hasher)
        at = np.minimum(np.searchsorted(known, term), len(known) - 1)
        hit = known[at] == term
        out[row[hit], at[hit]] = 1
    return out


def score(text: Column, model: ToxicityModel) -> Column:
    """The score of each ``text``, 0 (harmless) to 1 (toxic)."""

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = SpanHasher()
        for column in batches:
            parts = [model.linear.score(presence(column[a:b], model.terms, hasher)) for a, b in slices(column)]
            yield pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return scored(text)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each batch and term: the numbers of toxic and of drawn documents that have it."""
    hasher = SpanHasher()
    for batch in batches:
        toxic, drawn = (np.asarray(batch[name]) for name in ("toxic", "drawn"))
        for a, b in slices(batch["text"]):
            row, term = terms(batch["text"][a:b], hasher)
            term, at = np.unique(term, return_inverse=True)
            at, row = np.divmod(np.unique(at * (b - a) + row), b - a)
            yield pa.RecordBatch.from_arrays(
                [pa.array(term)] + [pa.array(np.bincount(at, x[a:b][row], len(term)).astype(np.int64))
                                    for x in (toxic, drawn)], ["term", "toxic", "drawn"])


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
                   prior: float | None = None) -> ToxicityModel:
    """Fit on about ``sample_rows`` toxic documents (label 1) and as many unlabelled ones.

    ``labels`` has ``doc_id`` and ``toxic``. ``prior`` is the share of toxic
    documents; by default it is estimated as the share of 1 among the labels.
    Which documents are sampled depends on their ids alone.
    """
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
    seen = known.agg(F.sum((F.col("toxic") == 1).cast("long")), F.count("*")).first()
    toxic, labelled = seen[0] or 0, seen[1]
    nothing = np.zeros((0, 0), np.float32)
    if not toxic:
        return ToxicityModel(np.zeros(0, np.int64), train(nothing, nothing, 0.0))
    draw = F.abs(F.xxhash64("doc_id", F.lit("sample"))) / F.lit(float(2 ** 63))
    confirmed = (known.where((F.col("toxic") == 1) & (draw < sample_rows / toxic))
                 .select("doc_id", F.lit(True).alias("toxic")).dropDuplicates(["doc_id"]))
    share = sample_rows / max(docs.count(), 1)
    sample = (docs.select("doc_id", "text").join(F.broadcast(confirmed), "doc_id", "left")
              .select("doc_id", "text", F.coalesce("toxic", F.lit(False)).alias("toxic"),
                      F.coalesce(1 - draw < share, F.lit(False)).alias("drawn"))
              .where("toxic or drawn").dropDuplicates(["doc_id"]))
    totals = sample.agg(F.sum(F.col("toxic").cast("long")), F.sum(F.col("drawn").cast("long"))).first()
    if not totals[0] or not totals[1]:
        return ToxicityModel(np.zeros(0, np.int64), train(nothing, nothing, toxic / labelled))
    in_toxic, in_drawn = F.col("toxic") / totals[0], F.col("drawn") / totals[1]
    # A term speaks for toxicity by how much more of the toxic documents have it, in standard errors.
    best = (sample.select("text", "toxic", "drawn").mapInArrow(_count_terms, "term long, toxic long, drawn long")
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("drawn").alias("drawn"))
            .where((in_toxic >= LEAST_SHARE) & (F.col("toxic") >= 3))
            .orderBy(((in_toxic - in_drawn) / F.sqrt(in_toxic + in_drawn)).desc(), "term").limit(TERMS))
    chosen = np.sort(np.array([r.term for r in best.select("term").collect()], np.int64))

    @F.arrow_udf("binary")
    def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = SpanHasher()
        for column in batches:
            yield pa.array([np.packbits(x > 0).tobytes() for a, b in slices(column)
                            for x in presence(column[a:b], chosen, hasher)], pa.binary())

    rows = sample.select("toxic", "drawn", packed("text").alias("x")).toArrow()
    bits = np.frombuffer(b"".join(rows["x"].to_pylist()), np.uint8).reshape(len(rows), -1)
    x = np.unpackbits(bits, axis=1)[:, :len(chosen)].astype(np.float32)
    return ToxicityModel(chosen, train(x[rows["toxic"].to_numpy()], x[rows["drawn"].to_numpy()],
                                       toxic / labelled if prior is None else prior, decay=DECAY))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents of a folder for toxicity.

    Labels are learned from four fifths of the documents; ``held_out`` marks
    the last fifth, on which the classifier can be judged.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = part("doc_id", 5) == 0
    model = learn_toxicity(docs.where(~held_out), labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC).cast("int")))
