"""Removing passages that occur more than once, by grouping suffixes by hashes.

Every byte covered by a string of ``width`` bytes that also starts somewhere
else, in the same or another text, is repeated. Sorting all suffixes by their
first ``width`` bytes would show these strings as groups of equal suffixes, but
move a row for every byte. Here suffixes are grouped by digits, a digit being
the hash of many bytes, and whatever is alone in its group after a digit leaves:

1. The leader of a suffix is the least hashed gram among its first positions.
   Equal suffixes have equal leaders at equal places, and neighbouring suffixes
   mostly share theirs, so they go through the first passes as one row. The
   first digit is the text from the leader on that all of them contain.
2. The second digit is everything that the row's suffixes contain. If another
   row agrees on it, all of them are repeated.
3. Rows that agree on the first digit but not on the second are taken apart:
   the last digit is the whole ``width`` bytes of each single suffix.

Grouping by a digit is a counted aggregation, so a passage that a third of all
texts share is combined before it moves. Digits are compared by 64-bit hashes.

With ``words``, ``width`` counts words: a suffix starts at each word, and a byte
is repeated if it lies in ``width`` consecutive words that also stand somewhere
else, with the same white space between them. Neighbouring short repeats never
add up to a long one.
Null and empty texts have nothing to remove. Repeated rows repeat each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockframes.session import WorkTables

from .text_arrays import SpanHasher, is_space, mix, runs, slices, text_bytes
from .work_tables import probably_in

#: Bytes or words of a gram, the unit that leaders are chosen from.
GRAM, GRAM_WORDS = 16, 3


def reach_for(width: int, gram: int = GRAM) -> int:
    """How many first positions of a suffix its leader is chosen from: a power of two."""
    if width < 3 * gram:
        raise ValueError(f"width must be at least {3 * gram}")
    return 1 << ((width // 3).bit_length() - 1)


def _positions(data: np.ndarray, offsets: np.ndarray, words: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every byte or word, and the rows' offsets among them."""
    if words:
        return runs(~is_space(data), offsets)
    each = np.arange(len(data) + 1)
    return each[:-1], each[1:], offsets


def _starting(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Position and row of every suffix that has ``width`` positions in its row."""
    size = np.maximum(np.diff(bounds) - width + 1, 0)
    before = np.r_[0, np.cumsum(size)]
    return np.arange(before[-1]) + np.repeat(bounds[:-1] - before[:-1], size), np.repeat(np.arange(len(size)), size)


def led_suffixes(column: pa.Array, width: int, hasher: SpanHasher, words: bool = False) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring suffixes with the same leader.

    For each run: row number, first byte and end of all that its suffixes
    contain (from the start of the text), the first digit and the second digit.
    """
    data, offsets = text_bytes(column)
    hasher.read(data)
    starts, ends, bounds = _positions(data, offsets, words)
    at, row = _starting(bounds, width)
    if not len(at):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    gram = GRAM_WORDS if words else GRAM
    reach, low = reach_for(width, gram), np.uint64(0xFFFFFFFF)
    grams = hasher.spans(starts[:1 - gram], ends[gram - 1:]) if words else hasher.windows(gram)
    rank = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    span = 1
    while span < reach:
        rank = np.minimum(rank[:-span], rank[span:])
        span *= 2
    leader = (rank[at] & low).astype(np.int64)
    new = np.flatnonzero(np.r_[True, (leader[1:] != leader[:-1]) | (at[1:] != at[:-1] + 1)])
    first, last, leader, row = at[new], at[np.r_[new[1:], len(at)] - 1], leader[new], row[new]
    begin, end = starts[first], ends[last + width - 1]
    whole = mix(hasher.spans(begin, end) * np.uint64(7) + (leader - first).astype(np.uint64))
    return row, begin - offsets[row], end - offsets[row], hasher.spans(starts[leader], ends[leader + width - reach]), whole


def _runs(docs: DataFrame, width: int, words: bool) -> DataFrame:
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            for a, b in slices(batch["text"]):
                row, begin, end, core, whole = led_suffixes(batch["text"][a:b], width, hasher, words)
                yield pa.RecordBatch.from_arrays(
                    [batch["ref"][a:b].take(pa.array(row)), pa.array(begin.astype(np.int32)), pa.array(end.astype(np.int32)),
                     pa.array(core.view(np.int64)), pa.array(whole.view(np.int64))], ["ref", "begin", "end", "core", "whole"])

    return docs.mapInArrow(found, "ref long, begin int, end int, core long, whole long")


def _suffixes(contexts: DataFrame, width: int, words: bool) -> DataFrame:
    """Every single suffix of ``ref, run, context`` rows, with the hash of its first ``width`` bytes or words.

    ``run`` is where the context begins in its text.
    """

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            for a, b in slices(batch["context"]):
                data, offsets = text_bytes(batch["context"][a:b])
                hasher.read(data)
                starts, ends, bounds = _positions(data, offsets, words)
                at, row = _starting(bounds, width)
                begin, end = starts[at], ends[at + width - 1]
                ref, run = (np.asarray(batch[c][a:b])[row] for c in ("ref", "run"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hasher.spans(begin, end).view(np.int64)), pa.array(ref), pa.array(run),
                     *(pa.array((run + x - offsets[row]).astype(np.int32)) for x in (begin, end))],
                    ["suffix", "ref", "run", "begin", "end"])

    return contexts.mapInArrow(single, "suffix long, ref long, run int, begin int, end int")


def reference(doc_id: str = "doc_id", text: str = "text") -> Column:
    """The number by which ranges name a document: a hash of its id and text."""
    return F.xxhash64(doc_id, text)


def repeated_ranges(docs: DataFrame, width: int, words: bool = False) -> DataFrame:
    """``ref, ranges`` for each document with repeated bytes; ranges may overlap.

    ``docs`` has ``doc_id`` and ``text``; a range is ``begin`` and ``end`` in bytes.
    """
    docs, work = docs.select(reference().alias("ref"), "text"), WorkTables()
    found = _runs(docs, width, words)
    cores = work.settle(found.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core"), "repeated-cores")
    found = work.settle(found.join(cores, "core"), "suffix-runs")
    kinds = work.settle(found.groupBy("core", "whole").agg(F.count("*").alias("n"), F.min(F.struct("ref", "begin", "end")).alias("run")),
                   "run-kinds")
    # A run that nobody equals may still hold suffixes that another kind with the same core has too.
    mixed = work.settle(kinds.groupBy("core").agg(F.count("*").alias("kinds"), F.min("n").alias("least"))
                   .where("kinds > 1 and least = 1").select("core"), "mixed-cores")
    asked = work.settle(kinds.join(mixed, "core").select("run.*", (F.col("n") == 1).alias("alone")), "mixed-runs")
    wanted = probably_in(asked.select("ref"))
    contexts = work.settle(docs.where(wanted(F.col("ref"))).dropDuplicates(["ref"]).join(asked, "ref").select(
        "ref", F.col("begin").alias("run"), "alone", F.expr("substring(cast(text as binary), begin + 1, end - begin)").alias("context")), "run-contexts")
    shared = work.settle(_suffixes(contexts, width, words).groupBy("suffix").agg(F.count("*").alias("n")).where("n > 1").select("suffix"),
                    "repeated-suffixes")
    single = (_suffixes(contexts.where("alone"), width, words).join(shared, "suffix").groupBy("ref", "run")
              .agg(F.min("begin").alias("begin"), F.max("end").alias("end")).select("ref", "begin", "end"))
    alone = kinds.where("n = 1").select("run.ref", "run.begin")
    equal = found.join(alone, ["ref", "begin"], "left_anti").select("ref", "begin", "end")
    ranges = work.settle(equal.unionByName(single).groupBy("ref").agg(F.collect_set(F.struct("begin", "end")).alias("ranges")),
                         "repeated-ranges")
    work.drop(ranges)
    return ranges


def cut(text: Column, ranges: Column, characters: bool = False) -> Column:
    """``text`` without the bytes in ``ranges`` (null: none).

    Returns ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept``, the other bytes. With ``characters``, a character stays whole
    unless all of its bytes are in ranges, so ``kept`` is again valid UTF-8.
    """

    @F.arrow_udf("struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>")
    def without(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        counts, kept = np.zeros((len(texts), 3), np.int64), []
        data, offsets = text_bytes(texts)
        at, flat = np.r_[0, np.cumsum(ranges.value_lengths().fill_null(0))], ranges.flatten()
        begins, ends = (np.asarray(flat.field(k)) for k in (0, 1))
        for k in range(len(texts)):
            own = data[offsets[k]:offsets[k + 1]]
            if at[k] < at[k + 1]:
                depth = np.zeros(len(own) + 1, np.int64)
                np.add.at(depth, begins[at[k]:at[k + 1]], 1)
                np.add.at(depth, ends[at[k]:at[k + 1]], -1)
                gone = np.cumsum(depth)[:-1] > 0
                if characters:
                    head = np.flatnonzero((own & 0xC0) != 0x80)
                    gone = np.repeat(np.logical_and.reduceat(gone, head), np.diff(np.r_[head, len(own)]))
                counts[k, 1:] = gone.sum(), np.count_nonzero(gone & ~np.r_[False, gone[:-1]])
                own_kept = own[~gone]
            else:
                own_kept = own
            counts[k, 0] = len(own)
            kept.append(own_kept.tobytes())
        return pa.StructArray.from_arrays([*map(pa.array, counts.T.copy()), pa.array(kept, pa.binary())],
                                          ["n_bytes", "n_removed", "n_spans", "kept"])

    return without(text, ranges)


def cut_repeats(docs: DataFrame, width: int, words: bool = False) -> DataFrame:
    """``docs`` with all repeated passages of ``width`` bytes or ``words`` and more removed from ``text``.

    Other columns and all rows stay as they are.
    """
    ranges = repeated_ranges(docs, width, words)
    rows = docs.select(F.struct("*").alias("row")).select("row", reference("row.doc_id", "row.text").alias("ref"))
    found = rows.join(ranges, "ref", "left").select("row", F.when(F.col("ranges").isNotNull(), cut(
        F.col("row.text"), F.col("ranges"), characters=True)["kept"].cast("string")).alias("kept"))
    return found.select(*(F.coalesce("kept", "row.text").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every 400-byte string that occurs twice from the documents of a folder, and report what went."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    ranges = repeated_ranges(docs, 400)
    return (docs.withColumn("ref", reference()).join(ranges, "ref", "left")
            .select("doc_id", cut(F.col("text"), F.col("ranges")).alias("cut"))
            .select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256")))
