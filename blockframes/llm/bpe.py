"""BPE encoding and decoding of whole texts with a given vocabulary file.

The file is one of the ``tokenizers`` library with a byte-level BPE model whose
words end in a marker. Results equal those of that library without added
special tokens.

Texts repeat their words, so each Arrow batch encodes every distinct word once.
All these words go through the merges together: an index maps each pair of
neighbouring symbols to all its positions. The merge ranks that occur are
applied in ascending order; each application replaces its pair at all positions
at once and files the new neighbouring pairs under their own, higher ranks.

Null texts count as empty: no tokens, and an empty decoded text. Strings of the
vocabulary's special tokens inside a text become those tokens.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .text_arrays import slices

#: Distinct words remembered between the batches of a task.
REMEMBERED = 400_000
#: New words taken through the merges at once. Working arrays and lists take about 700 bytes for each.
LEARNED = 150_000
#: Pairs looked up at once when the index is first filled.
FILED = 500_000
VOCABULARY = "word_bpe_49k.json"


class Vocabulary(NamedTuple):
    """A vocabulary as arrays. Merges are sorted by their pair, ``left * len(tokens) + right``."""

    tokens: list[str]
    inner: np.ndarray  # the symbol of each byte inside a word
    final: np.ndarray  # the symbol of each byte at a word's end
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray  # the symbol that each rank makes
    special: dict[str, int]
    pattern: str
    normalizer: str  # a tokenizer file without a model


def _byte_names() -> list[str]:
    """The character that stands for each byte: itself if it prints, else one from U+0100 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in prints]
    return [chr(b) if b in prints else chr(0x100 + others.index(b)) for b in range(256)]


def load_vocabulary(path: str) -> Vocabulary:
    """Read a vocabulary file; files of another kind raise ``ValueError``."""
    with open(path, encoding="utf-8") as file:
        whole = json.load(file)
    model, added = whole["model"], whole["added_tokens"]
    split, *levels = (whole["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    end = model.get("end_of_word_suffix")
    plain = (model["type"] == "BPE" and end and not model.get("continuing_subword_prefix") and not model.get("dropout")
             and not model.get("ignore_merges") and whole["decoder"] is None
             and [x["type"] for x in levels] == ["ByteLevel"] and not levels[0]["add_prefix_space"]
             and not levels[0]["use_regex"] and split.get("behavior") == "Removed" and split.get("invert")
             and not any(x["lstrip"] or x["rstrip"] or x["single_word"] or x["normalized"] for x in added))
    if not plain:
        raise ValueError(f"{path} is not a byte-level BPE vocabulary with word ends")
    ids = model["vocab"] | {x["content"]: x["id"] for x in added}
    tokens = [""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        tokens[i] = token
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    left, right, merged = (np.array([ids[x] for x in side], np.int64)
                           for side in (*zip(*merges), [a + b for a, b in merges]))
    made = np.full(len(tokens), -1)
    made[merged] = np.arange(len(merged))
    if (np.maximum(made[left], made[right]) >= np.arange(len(merged))).any():
        raise ValueError(f"{path} has a merge that ranks before its own parts")
    pairs = left * len(tokens) + right
    order = np.argsort(pairs)
    names = _byte_names()
    return Vocabulary(tokens, np.array([ids[x] for x in names]), np.array([ids[x + end] for x in names]),
                      pairs[order], order, merged, {x["content"]: x["id"] for x in added},
                      split["pattern"]["Regex"], json.dumps(whole | {
                          "model": {"type": "BPE", "vocab": {}, "merges": []}, "added_tokens": [],
                          "truncation": None, "padding": None}))


def merge_words(words: list[bytes], v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all ``words`` (none empty) in one array, and the words' offsets in it."""
    data = np.frombuffer(b"".join(words), np.uint8)
    ends = np.cumsum([len(w) for w in words])
    n = len(data)
    symbol = v.inner.astype(np.int32)[data]
    symbol[ends - 1] = v.final[data[ends - 1]]
    after, before = np.arange(1, n + 1, dtype=np.int32), np.arange(-1, n - 1, dtype=np.int32)
    after[ends - 1] = -1
    before[np.r_[0, ends[:-1]]] = -1
    index: dict[int, list[np.ndarray]] = {}
    waiting: list[int] = []

    def file(at: np.ndarray) -> None:
        """Put the pairs that start at ``at`` into the index, by rank."""
        key = symbol[at].astype(np.int64) * len(v.tokens) + symbol[after[at]]
        place = np.minimum(np.searchsorted(v.pairs, key), len(v.pairs) - 1)
        known = v.pairs[place] == key
        rank, at = v.ranks[place[known]], at[known]
        if not len(at):
            return
        order = np.argsort(rank, kind="stable")
        rank, at = rank[order], at[order]
        cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
        for r, some in zip(rank[np.r_[0, cuts]].tolist(), np.split(at, cuts) if len(cuts) else [at]):
            if r not in index:
                index[r] = []
                heapq.heappush(waiting, r)
            index[r].append(some)

    pair_of = np.empty(len(v.pairs), np.int64)
    pair_of[v.ranks] = v.pairs
    for k in range(0, n, FILED):
        file(k + np.flatnonzero(after[k:k + FILED] >= 0).astype(np.int32))
    while waiting:
        rank = heapq.heappop(waiting)
        at = np.unique(np.concatenate(index.pop(rank)))
        left, right = divmod(int(pair_of[rank]), len(v.tokens))
        at = at[(symbol[at] == left) & (after[at] >= 0)]
        at = at[symbol[after[at]] == right]
        if left == right and len(at) > 1:  # in a run of the same symbol, every other pair from its start
            k = np.arange(len(at))
            first = np.r_[True, after[at[:-1]] != at[1:]]
            at = at[(k - np.maximum.accumulate(np.where(first, k, 0))) % 2 == 0]
        if not len(at):
            continue
        gone = after[at]
        beyond = after[gone]
        symbol[at], symbol[gone], after[at] = v.merged[rank], -1, beyond
        before[beyond[beyond >= 0]] = at[beyond >= 0]
        earlier = before[at]
        file(np.concatenate([earlier[earlier >= 0], at[beyond >= 0]]))
    left = symbol >= 0
    return symbol[left].astype(np.int32), np.r_[0, np.cumsum(left)[ends - 1]]


class Encoder:
    """Encodes Arrow text columns; keeps the tokens of words that it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        library = Tokenizer.from_str(vocabulary.normalizer)
        self.normalize, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.find = regex.compile(vocabulary.pattern).findall
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None
        self._forget()

    def _forget(self) -> None:
        self.number: dict[bytes, int] = {}
        self.ids, self.offsets = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _normal(self, words: list[str]) -> list[str]:
        """Each word in its normal form, most of them in a single call."""
        joined = self.normalize(" ".join(words)).split(" ")
        return joined if len(joined) == len(words) else [self.normalize(w) for w in words]

    def _pieces(self, word: str) -> list[str]:
        """A word cut into the parts that are merged on their own."""
        if word.isalpha():
            return [word]
        # Beyond ASCII, libraries differ on which characters are letters.
        return self.find(word) if word.isascii() else [word[a:b] for _, (a, b) in self.split(word)]

    def learn(self, words: list[bytes]) -> None:
        """Find the tokens of new words, which hold no ASCII white space."""
        parts: list[tuple[int, str | int]] = []  # word number, and a text or a special token
        for k, word in enumerate(w.decode() for w in words):
            if self.special and "<" in word or self.special and self.special.search(word):
                parts += [(k, self.v.special.get(x, x)) for x in self.special.split(word) if x]
            else:
                parts.append((k, word))
        normal = iter(self._normal([x for _, x in parts if isinstance(x, str)]))
        pieces: dict[str, int] = {}
        owner, piece = [], []
        for k, x in parts:
            if isinstance(x, int):
                owner.append(k)
                piece.append(-1 - x)
                continue
            x = next(normal)
            for y in self._pieces(x):
                owner.append(k)
                piece.append(pieces.setdefault(y, len(pieces)))
        ids, at = merge_words([x.encode() for x in pieces], self.v) if pieces else (np.zeros(0, np.int32), np.zeros(1, np.int64))
        specials = np.array(sorted({-1 - p for p in piece if p < 0}), np.int32)
        at = np.r_[at, at[-1] + 1 + np.arange(len(specials))]
        ids = np.r_[ids, specials]
        piece = np.array(piece, np.int64)
        piece = np.where(piece < 0, len(pieces) + np.searchsorted(specials, -1 - piece), piece)
        owned, _ = gather(ids, at, piece)
        count = np.bincount(np.array(owner, np.int64), np.diff(at)[piece], len(words)).astype(np.int64)
        for word in words:
            self.number[word] = len(self.number)
        self.ids = np.r_[self.ids, owned]
        self.offsets = np.r_[self.offsets, self.offsets[-1] + np.cumsum(count)]

    def encode(self, column: pa.Array) -> Iterator[tuple[int, int, pa.ListArray]]:
        """The tokens of a column, in slices of a bounded number of bytes with their first row and end."""
        texts = column.cast(pa.large_binary()).fill_null(b"")
        parts = list(slices(column))
        new: set[bytes] = set()
        for a, b in parts:
            for text in texts[a:b].to_pylist():
                new.update(text.split())
        if len(self.number) + len(new) > REMEMBERED:
            self._forget()
        words = [w for w in new if w not in self.number]
        del new
        for k in range(0, len(words), LEARNED):
            self.learn(words[k:k + LEARNED])
        for a, b in parts:
            words = [text.split() for text in texts[a:b].to_pylist()]
            number = np.fromiter((self.number[w] for some in words for w in some), np.int64)
            ids, at = gather(self.ids, self.offsets, number)
            yield a, b, pa.ListArray.from_arrays(pa.array(at[np.cumsum([0, *map(len, words)])].astype(np.int32)), pa.array(ids))


def gather(values: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of the given rows of a ragged array, one after the other, and their new offsets."""
    size = (offsets[1:] - offsets[:-1])[rows]
    at = np.r_[0, np.cumsum(size)]
    return values[np.arange(at[-1]) + np.repeat(offsets[:-1][rows] - at[:-1], size)], at


def decode(tokens: pa.ListArray, strings: pa.Array) -> pa.Array:
    """The text of each list of tokens: their strings with single spaces between. Null counts as empty."""
    tokens = tokens.cast(pa.list_(pa.int32())).fill_null([])
    return pc.binary_join(pa.ListArray.from_arrays(
        pc.subtract(tokens.offsets, tokens.offsets[0]), strings.take(tokens.flatten())), " ")


def with_tokens(docs: DataFrame, vocabulary: Vocabulary, decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``tokens`` (array of integers) of each document, and with ``decoded`` the tokens' text."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, strings = Encoder(vocabulary), pa.array(vocabulary.tokens)
        for batch in batches:
            for a, b, tokens in encoder.encode(batch["text"]):
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"][a:b], "tokens": tokens} | (
                    {"decoded": decode(tokens, strings)} if decoded else {}))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encoded, f"doc_id {id_type}, tokens array<int>" + ", decoded string" * decoded)


def token_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode all documents of a folder, with digests of both results.

    ``vocabulary`` is the path of a vocabulary file, by default a word-level
    one in the folder that the environment variable TOKENIZER_DIR names.
    """
    v = load_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return (with_tokens(spark.read.parquet(f"{folder}/documents.parquet"), v, decoded=True)
            .select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))
