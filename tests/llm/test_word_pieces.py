"""Byte-pair tokens against the tokenizers library."""

from __future__ import annotations

import random
import tracemalloc

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marquee.llm import word_pieces

LIBRARY = Tokenizer.from_file(word_pieces.default_model())
CODEC = word_pieces.codec(word_pieces._definition(None))


def ids_of(text: str) -> list[int]:
    return LIBRARY.encode(text, add_special_tokens=False).ids


def test_texts_of_a_table(docs, no_docs, rows):
    odd = docs.selectExpr("*", "1 AS token_ids", "2 AS decoded")
    done = word_pieces.decode_tokens(word_pieces.encode_texts(odd))
    assert done.columns == [*docs.columns, "token_ids", "decoded"]
    found = {r.doc_id: (r.token_ids, r.decoded) for r in done.collect()}
    for doc_id, text, *_ in rows:
        ids = None if text is None else ids_of(text)
        assert found[doc_id] == (ids, None if ids is None else LIBRARY.decode(ids, skip_special_tokens=False))
    assert word_pieces.encode_texts(no_docs).count() == 0


def test_words_that_share_prefixes():
    draw = random.Random(1)
    words = {"".join(draw.choice("aehinst") for _ in range(draw.randint(1, 14))) for _ in range(3000)}
    text = " ".join([*sorted(words), "in", "inn", "inner", "innermost", "a" * 70_000, "a" * 70_001])
    assert CODEC.encode([text])[0] == b"".join(i.to_bytes(4, "little") for i in ids_of(text))


def test_many_different_words_take_little_memory():
    # Made-up words, all different.
    draw = random.Random(2)
    texts = [" ".join("".join(draw.choices("aehinst", k=11)) for _ in range(20_000)) for _ in range(12)]
    tracemalloc.start()
    try:
        for text in texts:
            CODEC.encode([text])
        kept, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert kept < 40e6


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.sampled_from(["<|endoftext|>", "it's", "ÅΣ", "\x1c", "\x85", "İ", "</w>", "e", "́"])))
def test_any_text(parts):
    text = "".join(parts)
    assert CODEC.encode([text])[0] == b"".join(i.to_bytes(4, "little") for i in ids_of(text))
