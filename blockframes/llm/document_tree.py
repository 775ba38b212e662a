"""Document fingerprints: Merkle trees over pieces, paragraphs and sections.

A text is cut into paragraphs at line breaks and into sections at blank lines.
Paragraphs are cut further into pieces of a few words, at words that their own
hash picks, so an edit moves no cut but those beside it. Each node of the tree
hashes its children in their order; a piece hashes all its bytes, including the
white space up to the next.

The fingerprint is a string: 16 hexadecimal digits of the root, then for each
piece four characters of its hash and one that says what ends there: ``.`` the
piece, ``,`` its paragraph, ``;`` its section. Equal texts have equal
fingerprints. Where roots differ, :func:`edits` compares sections, goes down into the
paragraphs of those that differ, and into their pieces, and so tells from two
fingerprints alone which pieces were replaced by which; :func:`pieces` cuts a text
into these. Null texts count as empty: they have a root and no pieces.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text_arrays import SpanHasher, is_space, mix, runs, slices, text_bytes

#: One word in so many ends a piece.
WORDS_PER_PIECE = 6
DIGITS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
ROOT = 16


def _combine(children: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash for each group of children, which begins at ``first``; order counts."""
    if not len(children):
        return children
    place = np.arange(len(children)) - np.repeat(first, np.diff(np.r_[first, len(children)]))
    return mix(np.add.reduceat(mix(children ^ mix(place.astype(np.uint64) + np.uint64(1))), first))


def cut(data: np.ndarray, offsets: np.ndarray, hasher: SpanHasher) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, first byte, end and level of every piece; ``hasher`` has read ``data``.

    At level 1 the piece ends its paragraph, at level 2 its section too.
    """
    rows = len(offsets) - 1
    starts, ends, at = runs(~is_space(data), offsets)
    # The white space after a word tells whether a paragraph or a section ends.
    row = np.repeat(np.arange(rows), np.diff(at))
    following = np.r_[starts[1:], len(data)]
    final = np.r_[row[1:] != row[:-1], True][:len(row)]
    following = np.where(final, offsets[1:][row], following)
    breaks = np.r_[0, np.cumsum(data == 0x0A)]
    lines = breaks[following] - breaks[ends]
    level = np.where(final | (lines > 1), 2, np.where(lines == 1, 1, 0))
    stop = (level > 0) | (hasher.spans(starts, ends) % np.uint64(WORDS_PER_PIECE) == 0)
    level, end, row = level[stop], following[stop], row[stop]
    # A piece begins where the last one ended, or with the text.
    begin = np.r_[0, end[:-1]][:len(end)]
    first = np.r_[True, row[1:] != row[:-1]][:len(row)]
    return row, np.where(first, offsets[:-1][row], begin), end, level


def fingerprints(column: pa.Array, hasher: SpanHasher) -> pa.Array:
    data, offsets = text_bytes(column)
    rows = len(column)
    hasher.read(data)
    row, begin, end, level = cut(data, offsets, hasher)
    piece = hasher.spans(begin, end)

    node, up = piece, level
    for height in (1, 2):
        tail = up >= height
        node = _combine(node, np.flatnonzero(np.r_[True, tail[:-1]][:len(tail)]))
        up = up[tail]
    count = np.bincount(row, minlength=rows)
    sections = np.bincount(row[level == 2], minlength=rows)
    # Texts without words are told apart by their white space.
    root = hasher.spans(offsets[:-1], offsets[1:])
    some = sections > 0
    root[some] = _combine(node, np.r_[0, np.cumsum(sections[some])][:-1])

    size = ROOT + 5 * count
    out_at = np.r_[0, np.cumsum(size)]
    out = np.empty(out_at[-1], np.uint8)
    shifts = np.arange(60, -1, -4, dtype=np.uint64)
    out[out_at[:-1, None] + np.arange(ROOT)] = np.frombuffer(b"0123456789abcdef", np.uint8)[
        ((root[:, None] >> shifts) & np.uint64(15)).astype(np.int64)]
    to = out_at[:-1][row] + ROOT + 5 * (np.arange(len(row)) - np.r_[0, np.cumsum(count)][:-1][row])
    code = (piece[:, None] >> np.array([58, 52, 46, 40], np.uint64)) & np.uint64(63)
    out[to[:, None] + np.arange(4)] = DIGITS[code.astype(np.int64)]
    out[to + 4] = np.frombuffer(b".,;", np.uint8)[level]
    return pa.LargeStringArray.from_buffers(rows, pa.py_buffer(out_at.astype(np.int64)), pa.py_buffer(out)).cast(pa.string())


def likeness(left: pa.Array, right: pa.Array) -> np.ndarray:
    """The share of pieces that two fingerprints have in common: 1 for equal ones, 0 for nothing shared."""
    found, sizes = [], []
    for column in (left, right):
        data, offsets = text_bytes(column)
        pieces = (np.diff(offsets) - ROOT) // 5
        row = np.repeat(np.arange(len(column)), pieces)
        step = np.arange(len(row)) - np.r_[0, np.cumsum(pieces)][:-1][row]
        code = data[(offsets[:-1][row] + ROOT + 5 * step)[:, None] + np.arange(4)].copy().view(np.uint32).ravel()
        found.append(np.unique(row.astype(np.uint64) << np.uint64(32) | code, return_counts=True))
        sizes.append(pieces)
    (a, n), (b, m) = found
    both, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    common = np.bincount((both >> np.uint64(32)).astype(np.int64), np.minimum(n[i], m[j]), len(left))
    same = np.asarray(pc.equal(left, right).to_numpy(zero_copy_only=False), bool)
    return np.where(same, 1.0, common / np.maximum(np.maximum(*sizes), 1))


def fingerprint(text: Column) -> Column:
    """The fingerprint of each ``text``."""

    @F.arrow_udf("string")
    def made(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = SpanHasher()
        for column in batches:
            parts = [fingerprints(column[a:b], hasher) for a, b in slices(column)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return made(text)


def pieces(text: Column) -> Column:
    """The pieces of each ``text``, in order; together they are the text, but for texts without words, which have none."""

    @F.arrow_udf("array<string>")
    def made(column: pa.Array) -> pa.Array:
        hasher, parts = SpanHasher(), []
        for a, b in slices(column):
            data, offsets = text_bytes(column[a:b])
            hasher.read(data)
            row, begin, end, _ = cut(data, offsets, hasher)
            texts = pa.array([data[i:j].tobytes() for i, j in zip(begin, end)], pa.binary()).cast(pa.string())
            parts.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(b - a + 1)), pa.int32()), texts))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.string()))

    return made(text)


def _aligned(left: list[str], right: list[str]) -> list[tuple[int, int]]:
    """Places of equal children that keep their order: common beginnings and ends, and between them those that occur once."""
    same, n, m = 0, len(left), len(right)
    while same < min(n, m) and left[same] == right[same]:
        same += 1
    while n > same and m > same and left[n - 1] == right[m - 1]:
        n, m = n - 1, m - 1
    once = [{x for x, k in Counter(side).items() if k == 1} for side in (left[same:n], right[same:m])]
    place = {x: j for j, x in enumerate(right[same:m], same) if x in once[1]}
    pairs = [(i, place[x]) for i, x in enumerate(left[same:n], same) if x in once[0] and x in place]
    # The longest chain of pairs that rises on both sides.
    ends: list[int] = []
    chains: list[tuple] = []
    for i, j in pairs:
        at = bisect_left(ends, j)
        chain = ((i, j), chains[at - 1] if at else None)
        ends[at:at + 1], chains[at:at + 1] = [j], [chain]
    middle, chain = [], chains[-1] if chains else None
    while chain:
        pair, chain = chain
        middle.append(pair)
    return [*((k, k) for k in range(same)), *reversed(middle), *((n + k, m + k) for k in range(len(left) - n))]


def differences(left: str, right: str) -> list[tuple[int, int, int, int]]:
    """``first, end, other_first, other_end``: pieces of ``left`` that other pieces of ``right`` stand for, in order."""
    found = []

    def children(body: str, first: int, end: int, marks: str) -> list[tuple[int, int]]:
        stops = [k + 1 for k in range(first, end) if body[5 * k + 4] in marks or k + 1 == end]
        return list(zip([first, *stops], stops))

    def descend(a: tuple[int, int], b: tuple[int, int], levels: tuple[str, ...]) -> None:
        if a[0] == a[1] or b[0] == b[1] or not levels:
            if a[0] < a[1] or b[0] < b[1]:
                found.append((*a, *b))
            return
        ours, theirs = (children(body, *span, levels[0]) for body, span in zip(bodies, (a, b)))
        keys = [[body[5 * i:5 * j] for i, j in parts] for body, parts in zip(bodies, (ours, theirs))]
        at, other = a[0], b[0]
        for i, j in _aligned(*keys):
            descend((at, ours[i][0]), (other, theirs[j][0]), levels[1:])
            at, other = ours[i][1], theirs[j][1]
        descend((at, a[1]), (other, b[1]), levels[1:])

    bodies = left[ROOT:], right[ROOT:]
    if left != right:
        descend((0, len(bodies[0]) // 5), (0, len(bodies[1]) // 5), (";", ",;", ".,;"))
    return found


def edits(left: Column, right: Column) -> Column:
    """Where two fingerprints differ, as an array of the places that :func:`differences` finds; null if either is null.

    Equal fingerprints have none, and so have different texts without words.
    """
    kind = "struct<first: int, end: int, other_first: int, other_end: int>"

    @F.arrow_udf(f"array<{kind}>")
    def found(left: pa.Array, right: pa.Array) -> pa.Array:
        names = ("first", "end", "other_first", "other_end")
        rows = [None if a is None or b is None else [dict(zip(names, x)) for x in differences(a, b)]
                for a, b in zip(left.to_pylist(), right.to_pylist())]
        return pa.array(rows, pa.list_(pa.struct([(n, pa.int32()) for n in names])))

    return found(left, right)


def edit_report(texts: DataFrame) -> DataFrame:
    """Fingerprint documents, an edited version of each and another text, and compare them.

    ``texts`` has ``doc_id, text, edited, other``; null texts count as empty.
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            for a, b in slices(batch["text"]):
                rows = batch.slice(a, b - a)
                own, edited, other = (fingerprints(rows[c], hasher) for c in ("text", "edited", "other"))
                yield pa.RecordBatch.from_arrays(
                    [*(rows[c] for c in ("doc_id", "n_chars", "edited_sha256")), own, edited,
                     pa.array(likeness(own, edited)), pa.array(likeness(own, other))],
                    ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select(
        "doc_id", F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"), "text", "edited", "other").mapInArrow(
        compared, f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                  "near_edited double, near_next double")
