import os

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from blockframes.llm import bpe

from .rows import documents, odd_rows, prose


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)


def test_tokens_equal_the_library(path):
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    letters = [chr(c) for c in range(0x3000) if not 0xD800 <= c < 0xE000]
    texts = [t for _, t in odd_rows()] + [f"a{c}a {c}1{c}" for c in letters] + [
        "aaaaaaa aaaa aaa !!!!!!!", "x" * 4000, "DON'T it's 'S", "İstanbul ΑΣ ΣΑ", "<|endoftext|><|startoftext|>a<|endoftext", "́a ́"]
    encoder = bpe.Encoder(bpe.load_vocabulary(path))
    lists = [tokens for _, _, tokens in encoder.encode(pa.array(texts, pa.string()))]
    found = [ids for tokens in lists for ids in tokens.to_pylist()]
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert found == expected
    strings = pa.array(encoder.v.tokens)
    decoded = [text for tokens in lists for text in bpe.decode(tokens, strings).to_pylist()]
    assert decoded == [library.decode(ids, skip_special_tokens=False) for ids in expected]


def test_forgetting_words_changes_nothing(path, monkeypatch):
    vocabulary = bpe.load_vocabulary(path)
    texts = [pa.array([prose(k, 50)]) for k in range(4)]
    encoder = bpe.Encoder(vocabulary)
    expected = [t.to_pylist() for x in texts for _, _, t in encoder.encode(x)]
    monkeypatch.setattr(bpe, "REMEMBERED", 60)
    encoder = bpe.Encoder(vocabulary)
    assert [t.to_pylist() for x in texts for _, _, t in encoder.encode(x)] == expected


def test_new_words_are_learned_in_bounded_groups(path, monkeypatch):
    vocabulary = bpe.load_vocabulary(path)
    texts = pa.array([prose(k, 50) for k in range(4)])
    expected = [t.to_pylist() for _, _, t in bpe.Encoder(vocabulary).encode(texts)]
    sizes, learn = [], bpe.Encoder.learn
    monkeypatch.setattr(bpe.Encoder, "learn", lambda self, words: sizes.append(len(words)) or learn(self, words))
    monkeypatch.setattr(bpe, "LEARNED", 7)
    monkeypatch.setattr(bpe, "REMEMBERED", 10)
    assert [t.to_pylist() for _, _, t in bpe.Encoder(vocabulary).encode(texts)] == expected
    assert len(sizes) > 2 and max(sizes) == 7


def test_documents_keep_their_ids(spark, path):
    rows = odd_rows()
    found = bpe.with_tokens(documents(spark, rows), bpe.load_vocabulary(path), decoded=True).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(r[0]) for r in rows)
    assert all(r.tokens == [] and r.decoded == "" for r in found if r.doc_id in (1, 2, 3))
    assert bpe.with_tokens(documents(spark, []), bpe.load_vocabulary(path)).count() == 0


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError):
        bpe.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
