"""Chat formatting: conversations as one training text with a loss mask.

A turn is written as ``<|im_start|>role``, a line break, its text,
``<|im_end|>`` and a line break. Control strings inside a text lose their
meaning by a backslash after the ``<`` (one more if there are some already),
which reading takes away again. The loss mask covers the texts of assistants.

Turns are sorted by range, so a very long conversation is spread over several
tasks. Each task puts a batch of turns together in columns: the lengths of all
segments give their offsets by a cumulative sum, and headers and texts are
copied to these places of one preallocated buffer. Where a batch or a task
ends inside a conversation, the conversation goes on in a further part; its
text is its parts in order.

Turns with equal numbers are ordered by role and text, null numbers come
first. Null roles and texts count as empty. Rows without ``conv_id`` form one
conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from .text_arrays import slices, text_bytes

START, END = b"<|im_start|>", b"<|im_end|>\n"
LEARNED_ROLE = "assistant"


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\1\\|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(roles: pa.Array) -> pa.Array:
    return escape(pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All turns as one buffer, each turn's offset in it, and begin and end of each text."""
    role, role_at = text_bytes(_escape_role(roles))
    text, text_at = text_bytes(escape(texts))
    n = len(roles)
    size = np.stack([np.full(n, len(START)), np.diff(role_at), np.ones(n, np.int64), np.diff(text_at), np.full(n, len(END))], 1)
    at = np.r_[0, np.cumsum(size.ravel())]
    place = at[:-1].reshape(n, 5)
    out = np.empty(at[-1], np.uint8)
    for column, constant in ((0, START), (2, b"\n"), (4, END)):
        out[place[:, column, None] + np.arange(len(constant))] = np.frombuffer(constant, np.uint8)
    for column, data, source in ((1, role, role_at), (3, text, text_at)):
        out[np.arange(len(data)) + np.repeat(place[:, column] - source[:-1], np.diff(source))] = data
    return out, np.r_[place[:, 0], at[-1]], place[:, 3:5]


def format_chats(turns: DataFrame) -> DataFrame:
    """``conv_id, part, text, loss`` from ``conv_id, turn, role, text``.

    ``loss`` lists the byte ranges of the part's UTF-8 text that are learned.
    """

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for batch in batches:
            roles, texts = (batch[c].cast(pa.string()).fill_null("") for c in ("role", "text"))
            for a, b in slices(texts):
                out, at, inner = assemble(roles[a:b], texts[a:b])
                conv = batch["conv_id"][a:b]
                changes = pc.or_kleene(pc.not_equal(conv[1:], conv[:-1]).fill_null(False),
                                       pc.not_equal(conv[1:].is_null(), conv[:-1].is_null()))
                first = np.r_[0, 1 + np.flatnonzero(changes.to_numpy(zero_copy_only=False))]
                ends = np.r_[first, b - a]
                learned = pc.equal(roles[a:b], LEARNED_ROLE).to_numpy(zero_copy_only=False)
                begin = np.repeat(at[first], np.diff(ends))
                spans = (inner - begin[:, None])[learned]
                loss = pa.ListArray.from_arrays(
                    pa.array(np.r_[0, np.cumsum(learned)][ends].astype(np.int32)),
                    pa.StructArray.from_arrays([pa.array(x.copy()) for x in spans.T], ["begin", "end"]))
                text = pa.LargeStringArray.from_buffers(
                    len(first), pa.py_buffer(at[ends].astype(np.int64)), pa.py_buffer(out)).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [conv.take(pa.array(first)), pa.array(part + np.arange(len(first))), text, loss],
                    ["conv_id", "part", "text", "loss"])
                part += len(first)

    kind = turns.schema["conv_id"].dataType.simpleString()
    return (turns.select("conv_id", "turn", "role", "text").repartitionByRange("conv_id", "turn")
            .sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(formatted, f"conv_id {kind}, part long, text string, loss array<struct<begin:bigint,end:bigint>>"))


def read_turns(text: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns of a formatted text."""
    found = re.findall(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", text, re.DOTALL)
    return [(_unescape_role(role), unescape(content)) for role, content in found]


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read the result back, and return sizes and digests of what it says.

    ``turns_sha256`` covers role, line break, text and line break of every
    turn; ``loss_sha256`` and ``loss_chars`` the texts under the loss mask.
    """
    chats = format_chats(turns)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        held = None  # the conversation that is being read

        def done(conv, n_turns, said, loss_chars, loss, chars):
            return conv, n_turns, said.hexdigest(), loss_chars, loss.hexdigest(), chars

        for batch in batches:
            rows = []
            for conv, text, loss in zip(*(batch[c] for c in ("conv_id", "text", "loss"))):
                conv, text = conv.as_py(), text.as_py()
                if held is None or held[0] != conv:
                    rows += [done(*held)] if held else []
                    held = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, content in read_turns(text):
                    held[1] += 1
                    held[2].update(f"{role}\n{content}\n".encode())
                data = text.encode()
                for span in loss.as_py():
                    learned = unescape(data[span["begin"]:span["end"]].decode())
                    held[3] += len(learned)
                    held[4].update(learned.encode())
                held[5] += len(text)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(done(*held), types)], names)

    kind = chats.schema["conv_id"].dataType
    types = [to_arrow_type(kind), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return (chats.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(
        digests, f"conv_id {kind.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, "
                 "loss_sha256 string, formatted_chars long"))
