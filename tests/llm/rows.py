"""Small tables that the text tests build. All texts are invented."""

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, row string, chosen int"

WORDS = [a + b for a in "ba be bi bo bu da de di do du".split() for b in "ka ke ki ko ku la le li lo lu".split()]


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(words))


def documents(spark, rows):
    """``(doc_id, text)`` or ``(doc_id, text, source)`` rows with further columns, some named like working columns."""
    return spark.createDataFrame(
        [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", len(r[1] or ""), f"row {r[0]}", 7) for r in rows], DOCUMENTS)


def odd_rows():
    """Null, empty, blank and one-word texts, null and repeated ids, repeated rows, non-Latin text."""
    long = prose(1, 3000)
    return [(1, None), (2, ""), (3, " \n\t"), (4, "Word"), (4, "word"), (None, prose(2, 60)), (5, prose(2, 60)),
            (6, prose(3, 40)), (6, prose(3, 40)), (7, "é ñ 한국어 " * 30), (8, long), (9, long + " end"), (10, "\x00 ! <|endoftext|>")]
