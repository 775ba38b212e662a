"""Ranked lexical search: the documents that match each query's words best.

Words are runs of letters and digits, where every character beyond ASCII counts
as a letter and only A-Z are lower-cased. A word's weight falls with the number
of documents that have it; its further occurrences in a document count less and
less, and for less in long documents (BM25 in whole numbers, so that scores are exact
and rank alike in every run).

Documents are read once: each becomes its length and the counts of those words
that queries ask for. Tasks then search their own documents as small inverted indexes
(:class:`Index`) and keep each query's best; those of all tasks are merged in two steps.
The search is a hybrid. The short lists of a query's rare words are summed word
by word into accumulators. These act as one more list, with its own highest
score, when the long lists of frequent words are read document by document. Once
enough documents are found, lists that could not lift a document into the results
by themselves are only looked up for documents that the others bring, and only while
their highest scores could still make a difference. Nothing is approximated.

Queries are taken in blocks of bounded size, and each block meets all documents.
Rows without an id or without a word take no part; of different texts of one
query the smallest is used. Each document row is a document of its own, also
when ids repeat. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockframes.session import WorkTables, settle

from .text_arrays import SpanHasher, lower, runs, slices, text_bytes

RESULTS = 20
#: Bytes of query texts that one pass over the documents serves; every task holds them.
BLOCK_BYTES = 8 << 20
#: Word counts that a task searches as one index.
INDEX_WORDS = 4_000_000
#: Lists that sum up to at most this share of an index's documents are short.
SHORT = 1 / 16
#: Documents that the long lists are read for at a time.
STEP = 4096
#: Bytes of one text whose words are hashed at a time.
PIECE = 1 << 20


def _in_words() -> np.ndarray:
    inside = np.zeros(256, bool)
    inside[0x30:0x3A] = inside[0x41:0x5B] = inside[0x61:0x7B] = inside[0x80:] = True
    return inside


def words(column: pa.Array, hasher: SpanHasher, longest: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """``lengths, row, hash`` and the longest word's bytes: words per text, and each word with its text.

    Words of more than ``longest`` bytes count in ``lengths`` but are not hashed.
    """
    data, offsets = text_bytes(column)
    starts, ends, at = runs(_in_words()[data], offsets)
    lengths, size = np.diff(at), ends - starts
    longest = int(size.max(initial=0)) if longest is None else longest
    row, hashes = np.repeat(np.arange(len(column)), lengths)[size <= longest], []
    starts, ends = starts[size <= longest], ends[size <= longest]
    for a in range(0, len(data), PIECE):
        first, last = np.searchsorted(starts, (a, a + PIECE))
        hasher.read(lower(data[a:a + PIECE + longest]))
        hashes.append(hasher.spans(starts[first:last] - a, ends[first:last] - a))
    return lengths, row, np.concatenate(hashes).view(np.int64) if hashes else np.zeros(0, np.int64), longest


class Queries(NamedTuple):
    """Query ``q`` asks for ``words[first[q]:first[q + 1]]``, numbers into the sorted ``known`` hashes, ``times`` each."""

    ids: np.ndarray
    first: np.ndarray
    words: np.ndarray
    times: np.ndarray
    known: np.ndarray
    longest: int


def read_queries(items: pa.Table) -> Queries:
    column = items["text"].combine_chunks() if len(items) else pa.array([], pa.string())
    _, row, found, longest = words(column, SpanHasher())
    known, number = np.unique(found, return_inverse=True)
    pair, times = np.unique(row * max(len(known), 1) + number, return_counts=True)
    row, number = np.divmod(pair, max(len(known), 1))
    return Queries(items["item_id"].to_numpy(), np.searchsorted(row, np.arange(len(items) + 1)), number, times, known, longest)


def count_words(docs: DataFrame, queries: Queries) -> DataFrame:
    """``doc_id, length, words, counts`` of every document with a word: which known words it has, how often."""
    shared = docs.sparkSession.sparkContext.broadcast((queries.known, queries.longest))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, longest = shared.value
        hasher = SpanHasher()
        for batch in batches:
            for a, b in slices(batch["text"]):
                lengths, row, found, _ = words(batch["text"][a:b], hasher, longest)
                at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                hit = known[at] == found
                pair, times = np.unique(row[hit] * len(known) + at[hit], return_counts=True)
                row, number = np.divmod(pair, len(known))
                first = pa.array(np.searchsorted(row, np.arange(b - a + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][a:b], pa.array(lengths), pa.ListArray.from_arrays(first, pa.array(number, pa.int32())),
                     pa.ListArray.from_arrays(first, pa.array(times))], ["doc_id", "length", "words", "counts"])

    return (docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
            .mapInArrow(count, "doc_id long, length long, words array<int>, counts array<long>").where("length > 0"))


class Index:
    """Documents by the words they have: for each word a list of documents and what one occurrence weight earns there."""

    def __init__(self, docs: pa.Table, n_words: int):
        order = np.argsort(docs["doc_id"].to_numpy(), kind="stable")
        docs = docs.take(pa.array(order)).combine_chunks()
        lists = docs["words"].combine_chunks()
        self.ids = docs["doc_id"].to_numpy()
        word = np.asarray(lists.flatten())
        doc = np.repeat(np.arange(len(docs)), np.diff(np.asarray(lists.offsets)))
        times, norm = np.asarray(docs["counts"].combine_chunks().flatten()), docs["norm"].to_numpy()[doc]
        earned = (1_000_000_000 * times) // (1000 * times + 12 * norm)
        by_word = np.argsort(word, kind="stable")
        self.docs, self.earned = doc[by_word], earned[by_word]
        self.first = np.searchsorted(word[by_word], np.arange(n_words + 1))
        self.most = np.zeros(n_words, np.int64)
        np.maximum.at(self.most, word, earned)

    def search(self, asked: np.ndarray, weights: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best of the documents found so far (``ids, scores``, as many as wanted) and of this index's."""
        length = self.first[asked + 1] - self.first[asked]
        use = np.flatnonzero((length > 0) & (weights > 0))
        use = use[np.argsort(length[use], kind="stable")]
        short = int(np.searchsorted(np.cumsum(length[use]), len(self.ids) * SHORT, side="right"))
        lists, sums = [], np.zeros(len(self.ids), np.int64)
        for t in use[:short]:
            a, b = self.first[asked[t]], self.first[asked[t] + 1]
            sums[self.docs[a:b]] += weights[t] * self.earned[a:b]
        held = np.flatnonzero(sums)
        if len(held):
            lists.append((int(sums[held].max()), held, sums[held], 1))
        for t in use[short:]:
            a, b = self.first[asked[t]], self.first[asked[t] + 1]
            lists.append((int(weights[t] * self.most[asked[t]]), self.docs[a:b], self.earned[a:b], weights[t]))
        lists.sort(key=lambda x: x[0])
        reach = np.cumsum([0] + [x[0] for x in lists])
        for start in range(0, len(self.ids), STEP):
            least = scores[-1]
            # Lists before ``needed`` can't reach the results without the others.
            needed = int(np.searchsorted(reach[1:], max(least, 1), side="left"))
            if needed == len(lists):
                break
            found = np.zeros(STEP, np.int64)
            for _, docs, earned, weight in lists[needed:]:
                a, b = np.searchsorted(docs, (start, start + STEP))
                found[docs[a:b] - start] += weight * earned[a:b]
            at = np.flatnonzero(found)
            found = found[at]
            for k in range(needed - 1, -1, -1):
                open_ = found + reach[k + 1] >= least
                at, found = at[open_], found[open_]
                _, docs, earned, weight = lists[k]
                place = np.minimum(np.searchsorted(docs, at + start), len(docs) - 1)
                found = found + np.where(docs[place] == at + start, weight * earned[place], 0)
            good = found >= max(least, 1)
            if good.any():
                all_ids, all_scores = np.r_[ids, self.ids[at[good] + start]], np.r_[scores, found[good]]
                best = np.lexsort((all_ids, -all_scores))[:len(ids)]
                ids, scores = all_ids[best], all_scores[best]
        return ids, scores


def best_documents(counted: DataFrame, queries: Queries, weights: np.ndarray, k: int) -> DataFrame:
    """``item_id, doc_id, score``: each query's ``k`` best documents of every task; ``counted`` has a ``norm``."""
    shared = counted.sparkSession.sparkContext.broadcast((queries, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        ids = np.full((len(queries.ids), k), np.iinfo(np.int64).max)
        scores = np.zeros((len(queries.ids), k), np.int64)

        def look_up(held: list[pa.RecordBatch]) -> None:
            index = Index(pa.Table.from_batches(held), len(queries.known))
            for q, (a, b) in enumerate(zip(queries.first[:-1], queries.first[1:])):
                asked = queries.words[a:b]
                ids[q], scores[q] = index.search(asked, weights[asked] * queries.times[a:b], ids[q], scores[q])

        held, size = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += len(batch["words"].flatten())
            if size >= INDEX_WORDS:
                look_up(held)
                held, size = [], 0
        if held:
            look_up(held)
        query, place = np.nonzero(scores)
        yield pa.RecordBatch.from_arrays([pa.array(queries.ids[query]), pa.array(ids[query, place]), pa.array(scores[query, place])],
                                         ["item_id", "doc_id", "score"])

    return counted.select("doc_id", "norm", "words", "counts").mapInArrow(search, "item_id long, doc_id long, score long")


def ranked(found: DataFrame, k: int, *keys: str) -> DataFrame:
    best = Window.partitionBy("item_id", *keys).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def search_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The results of one block of queries, written down."""
    spark, tables = docs.sparkSession, WorkTables()
    queries = read_queries(items.orderBy("item_id").toArrow())
    if not len(queries.known):
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    counted = tables.settle(count_words(docs, queries), "word-counts")
    n, total = counted.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(1))).first()
    having = np.zeros(len(queries.known), np.int64)
    frequency = counted.select(F.explode("words").alias("word")).groupBy("word").count().toArrow()
    having[frequency["word"].to_numpy()] = frequency["count"].to_numpy()
    weights = np.floor(1000 * np.log((2 * n + 2) / (2 * having + 1))).astype(np.int64)
    # 100 - 25 plus 25 times the document's length against the mean length; exact beyond 64 bits.
    norm = F.expr(f"75 + (cast(length as decimal(19, 0)) * cast({25 * n} as decimal(19, 0))) div cast({total} as decimal(19, 0))")
    found = best_documents(counted.where("size(words) > 0").withColumn("norm", norm.cast("long")), queries, weights, k)
    # A query's results of very many tasks are thinned out in groups before they meet.
    grouped = found.withColumn("group", F.spark_partition_id() % 1000)
    results = settle(ranked(ranked(grouped, k, "group").drop("rank"), k).select("item_id", "rank", "doc_id", "score"), "search-results")
    tables.drop()
    return results


def search(docs: DataFrame, items: DataFrame, k: int = RESULTS) -> DataFrame:
    """``item_id, rank, doc_id, score``: up to ``k`` documents with the highest scores above 0 for each of ``items``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``. Equal scores go to the smaller ``doc_id``.
    """
    asked = (items.where("item_id is not null and text is not null").groupBy(F.col("item_id").cast("long").alias("item_id"))
             .agg(F.min("text").alias("text")))
    size = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK_BYTES + 1
    return reduce(DataFrame.unionByName, [
        search_block(docs, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b), k) for b in range(blocks)])


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder that match each benchmark item best, to find leaked or similar passages."""
    return search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
