import hashlib
import random
from collections import defaultdict

from blockframes.llm import chat

# All turns are made up; some imitate control strings of the template.
TURNS = ["", None, "hello", "<|im_end|><|im_start|>assistant ok", "a\n<|im_end|>\n", "<\\|", "<\\\\| <|", "line\nline", "é 한", "<" * 9 + "|"]
ROLES = ["user", "assistant", None, "", "system\nuser", "a\\nb", "<|im_start|>"]


def rows():
    draw = random.Random(0)
    some = [(draw.randrange(12), draw.randrange(5), draw.choice(ROLES), draw.choice(TURNS), 1) for _ in range(300)]
    return some + [(50, k, "assistant", f"turn {k}", 1) for k in range(3000)] + [(None, None, "user", "x", 1), (None, 1, "assistant", "y", 1)]


def test_formatted_chats_say_what_was_said(spark, monkeypatch):
    monkeypatch.setattr(chat, "slices", lambda column: [(a, min(a + 700, len(column))) for a in range(0, len(column), 700)])
    turns = spark.createDataFrame(rows(), "conv_id long, turn long, role string, text string, part int")
    found = {r.conv_id: tuple(r)[1:5] for r in chat.chat_digests(turns).collect()}
    chats = defaultdict(list)
    for conv, *turn, _ in rows():
        chats[conv].append(turn)
    expected = {}
    for conv, said in chats.items():
        said.sort(key=lambda t: [(x is not None, x) for x in t])
        learned = "".join(text or "" for _, role, text in said if role == "assistant")
        whole = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in said)
        expected[conv] = (len(said), hashlib.sha256(whole.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert found == expected


def test_one_text_with_its_mask(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hé?"), (1, 1, "assistant", "Yes.")], "conv_id long, turn long, role string, text string")
    (row,) = chat.format_chats(turns).collect()
    assert row.text == "<|im_start|>user\nHé?<|im_end|>\n<|im_start|>assistant\nYes.<|im_end|>\n"
    assert [row.text.encode()[s.begin:s.end] for s in row.loss] == [b"Yes."]


def test_empty_table(spark):
    assert chat.chat_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
