"""Byte-pair encoding and decoding of whole texts, word by word.

The distinct new words of many texts are merged together as arrays. In each
round every word merges its pair of neighbouring tokens that comes first in the
order of merges, wherever it stands in the word. What is learned of a word
serves all texts of a task.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

# Words whose tokens a task remembers; beyond it, it starts to learn them anew.
REMEMBERED = 100_000
# Texts that a worker encodes at a time.
ROWS = 256
# The rank of a pair that nothing merges.
NEVER = np.iinfo(np.int64).max

# Characters outside the Latin letters and common signs, which the tokenizer's own rules for case and letters must judge.
OTHER = re.compile("[^\x00-\u024f\u2010-\u2027\u2030-\u205e\u20a0-\u20bf]")


def default_model() -> str:
    """The merge table in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordCodec:
    """Encodes and decodes with a tokenizer file whose merges end words in a suffix."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        # The library's rules for words, without its own copy of the tokens.
        rules = spec | {"added_tokens": [], "pre_tokenizer": split, "model": model | {"vocab": {}, "merges": []}}
        library = Tokenizer.from_str(json.dumps(rules))
        self.normalizer, self.pre_tokenizer = library.normalizer, library.pre_tokenizer
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        # The tokens of single bytes, within a word and at its end.
        symbols = [pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(c)[0][0] for c in map(chr, range(192))]
        symbols = [s[-1] for s in symbols] + [chr(b) for b in range(192, 256)]
        self.inner, self.final = (np.array([vocab[s + end] for s in symbols]) for end in ("", suffix))
        # Merges by their pair of tokens, taken as one number.
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs])
        self.ranks = np.argsort(keys)
        self.keys, self.merged = keys[self.ranks], np.array([vocab[a + b] for a, b in pairs])
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        strings = {i: s for s, i in (vocab | special).items()}
        self.strings = pa.array([strings.get(i) for i in range(max(strings) + 1)])
        # No word has a space, so with one before them special tokens can't be taken for words.
        self.special_ids = {f" {s}": np.array([i], "<u4").tobytes() for s, i in special.items()}
        self.words = regex.compile(split["pattern"]["Regex"])
        self.forget()

    def forget(self) -> None:
        """Drop all that was learned from texts."""
        self.known = dict(self.special_ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as little-endian 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.forget()
        split = [self.split(t) for t in texts]
        self.learn(list(set().union(*split).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The strings of each list of tokens, word ends included, joined by spaces."""
        tokens = self.strings.take(ids.flatten())
        ends = pc.cumulative_sum(pc.fill_null(pc.list_value_length(ids), 0))
        offsets = pa.concat_arrays([pa.array([0], pa.int32()), ends])
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), " ")

    def split(self, text: str) -> list[str]:
        """The words of a text, and its special tokens with a space before them."""
        found, start = [], 0
        for special in self.special.finditer(text):
            found += [*self.split_words(text[start : special.start()]), f" {special[0]}"]
            start = special.end()
        return found + self.split_words(text[start:]) if found else self.split_words(text)

    def split_words(self, text: str) -> list[str]:
        """The lower-case words of a text without special tokens."""
        if OTHER.search(text):
            return [w for w, _ in self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(text))]
        return self.words.findall(text.lower())

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place of each pair of tokens in the order of merges."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        return np.where(self.keys[at] == pair, self.ranks[at], NEVER)

    def learn(self, words: list[str]) -> None:
        """Remember the token ids of new words."""
        data = [w.encode() for w in words]
        sizes, own = np.array([len(d) for d in data], np.int64), np.arange(len(words))
        text = np.frombuffer(b"".join(data), np.uint8)
        tokens, last = self.inner[text], np.cumsum(sizes) - 1
        tokens[last] = self.final[text[last]]
        ranks = np.append(self.rank(tokens[:-1], tokens[1:]), NEVER) if len(tokens) else tokens
        ranks[last] = NEVER  # a word's last token has no right neighbour
        while len(own):
            lowest = np.minimum.reduceat(ranks, np.cumsum(sizes) - sizes)
            done = lowest == NEVER
            if done.any():
                whole = np.repeat(done, sizes)
                ids, ends = tokens[whole].astype("<u4").tobytes(), (4 * np.cumsum(sizes[done])).tolist()
                self.known.update((words[w], ids[a:b]) for w, a, b in zip(own[done].tolist(), [0, *ends], ends))
                tokens, ranks, sizes, own, lowest = tokens[~whole], ranks[~whole], sizes[~done], own[~done], lowest[~done]
            word = np.repeat(np.arange(len(own)), sizes)
            at = np.flatnonzero(ranks == lowest[word])
            # In a run of equal tokens pairs overlap: every other one is merged, from the left.
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, at, 0))
            at = at[(at - run) % 2 == 0]
            tokens[at] = self.merged[ranks[at]]
            sizes = sizes - np.bincount(word[at], minlength=len(own))
            left = np.ones(len(tokens), bool)
            left[at + 1] = False
            tokens, ranks, at = tokens[left], ranks[left], at - np.arange(len(at))
            last = np.cumsum(sizes) - 1
            changed = np.zeros(len(tokens), bool)
            changed[at] = changed[at - 1] = True
            changed[last], ranks[last] = False, NEVER
            changed = np.flatnonzero(changed)
            ranks[changed] = self.rank(tokens[changed], tokens[changed + 1])


@lru_cache(maxsize=1)
def codec(definition: str) -> WordCodec:
    """The codec of this worker process."""
    return WordCodec(definition)


def _definition(path: str | None) -> str:
    with open(path or default_model(), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: str | None = None, text: str = "text") -> DataFrame:
    """Add ``token_ids`` array<int>, the tokens of every whole text (a column of that name is replaced).

    Special tokens are read where a text spells them out, and never added. A
    null text has null, an empty one no tokens.
    """
    kept, definition = docs.drop("token_ids"), _definition(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(definition)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                rows = batch.slice(start, ROWS)
                texts = rows.column(rows.schema.get_field_index(text))
                ids = coder.encode([t or "" for t in texts.to_pylist()])
                ends = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
                tokens = pa.array(np.frombuffer(b"".join(ids), np.int32))
                lists = pa.ListArray.from_arrays(pa.array(ends), tokens, mask=texts.is_null())
                yield pa.RecordBatch.from_arrays([*rows.columns, lists], [*rows.schema.names, "token_ids"])
        coder.forget()  # the worker may idle, or decode, while others encode

    return kept.mapInArrow(run, kept.withColumn("token_ids", F.lit(None).cast("array<int>")).schema)


def decode_tokens(encoded: DataFrame, model: str | None = None, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text that the token ids stand for; null where they are null.

    The tokenizer keeps neither letter case nor white space, so this is its
    own spelling of a text: tokens with their word ends, joined by spaces.
    """
    kept, definition = encoded.drop("decoded"), _definition(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                rows = batch.slice(start, ROWS)
                texts = codec(definition).decode(rows.column(rows.schema.get_field_index(ids)))
                yield pa.RecordBatch.from_arrays([*rows.columns, texts], [*rows.schema.names, "decoded"])

    return kept.mapInArrow(run, kept.withColumn("decoded", F.lit(None).cast("string")).schema)
