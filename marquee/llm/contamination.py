"""Benchmark decontamination: find benchmark passages in training documents.

Each shard of documents (a run of whole texts in a task) gets an FM-index over
its words: the Burrows-Wheeler transform in a wavelet tree, and a sample of
suffix positions. Benchmark phrases are looked up by backward search, located
through the sample, and merged into spans to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.hashing import text_slices, word_hashes, word_ranges

IS_WORD = np.zeros(256, bool)
IS_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

SHARD_BYTES = 4 << 20
BLOCK_BYTES = 8 << 20


class WaveletTree:
    """Counts of a symbol in any prefix of a sequence, one bit level at a time."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(~ones)])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often ``symbol[i]`` occurs before position ``end[i]``."""
        start = np.zeros_like(end)
        for bit, zeros in self.levels:
            one = symbol >> bit & 1 == 1
            start = np.where(one, zeros[-1] + start - zeros[start], zeros[start])
            end = np.where(one, zeros[-1] + end - zeros[end], zeros[end])
        return end - start


class PhraseIndex:
    """An FM-index over runs of symbols, each run followed by a 0."""

    SAMPLE = 8

    def __init__(self, text: np.ndarray, n_symbols: int):
        order, n = text.astype(np.int64), len(text)
        step = 1
        while True:  # sort suffixes by their first 1, 2, 4, ... symbols until all differ
            following = np.zeros(n, np.int64)
            following[:-step] = order[step:] + 1
            key = order * (max(n, n_symbols) + 2) + following
            rows = np.argsort(key, kind="stable")
            order = np.empty(n, np.int64)
            order[rows] = np.cumsum(np.concatenate([[0], np.diff(key[rows]) != 0]))
            step *= 2
            if order[rows[-1]] == n - 1 or step >= n:
                break
        self.last = text[rows - 1]
        self.tree = WaveletTree(self.last, max(1, int(n_symbols).bit_length()))
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_symbols + 1))])
        # Positions are kept for every eighth suffix and at the start of each run.
        self.position = np.where((rows % self.SAMPLE == 0) | (self.last == 0), rows, -1)

    def step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The row of the suffix that ``symbol`` makes when put before the suffix of ``row``."""
        return self.before[symbol] + self.tree.rank(symbol, row)

    def locate(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of the phrases, as (phrase numbers, positions).

        A phrase is a row of symbols of which the last ``lengths[i]`` count.
        """
        live = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        for back in range(1, phrases.shape[1] + 1):
            now = live[(lengths[live] >= back) & (low[live] < high[live])]
            symbol = phrases[now, -back]
            low[now], high[now] = self.step(symbol, low[now]), self.step(symbol, high[now])
        count = np.maximum(high - low, 0)
        phrase = np.repeat(live, count)
        row = np.arange(len(phrase)) + np.repeat(low - np.cumsum(count) + count, count)
        walked = np.zeros(len(row), np.int64)
        while len(far := np.flatnonzero(self.position[row] < 0)):
            row[far] = self.step(self.last[row[far]], row[far])
            walked[far] += 1
        return phrase, self.position[row] + walked


class Phrases:
    """The windows of ``width`` words of a block of benchmark items."""

    def __init__(self, items: list[tuple], width: int):
        batch = pa.RecordBatch.from_pydict({"text": pa.array([t for _, t in items], pa.string())})
        windows: dict[tuple, set] = {}
        at = 0
        for rows, data, offsets in text_slices(batch, "text"):
            words, first = word_hashes(data, offsets, IS_WORD)
            for i in range(rows.num_rows):
                own = words[first[i] : first[i + 1]].tolist()
                for k in range(max(1, len(own) - width + 1) if own else 0):
                    windows.setdefault(tuple(own[k : k + width]), set()).add(items[at + i][0])
            at += rows.num_rows
        self.items = list(windows.values())
        self.lengths = np.array([len(w) for w in windows], np.int64)
        self.vocabulary = np.unique(np.array([w for window in windows for w in window], np.uint64))
        self.symbols = np.zeros((len(windows), width), np.int64)
        for i, window in enumerate(windows):
            self.symbols[i, width - len(window) :] = np.searchsorted(self.vocabulary, np.array(window, np.uint64)) + 1

    def occurrences(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the windows occur in a shard's words, as (window numbers, word positions).

        Words that no window has cannot be part of an occurrence, nor can runs
        between them that are shorter than every window: only the rest is indexed.
        """
        none = np.zeros(0, np.int64)
        if not len(self.items) or not len(words):
            return none, none
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = np.zeros(len(words) + 2, bool)
        known[1:-1] = self.vocabulary[at] == words
        cut = np.zeros(len(words) + 1, bool)
        cut[first] = True
        starts = np.flatnonzero(known[1:] & (~known[:-1] | cut))
        ends = np.flatnonzero(known[:-1] & (~known[1:] | cut))
        long = ends - starts >= self.lengths.min()
        starts, sizes = starts[long], (ends - starts)[long] + 1
        if not len(starts):
            return none, none
        source = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        text = np.append(at, 0)[source] + 1
        text[np.cumsum(sizes) - 1] = 0
        window, position = PhraseIndex(text, len(self.vocabulary)).locate(self.symbols, self.lengths)
        return window, source[position]


def _merged(spans: np.ndarray) -> np.ndarray:
    """Overlapping and touching (start, end) rows joined, in order."""
    spans = spans[np.lexsort(spans.T[::-1])]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.concatenate([[True], spans[1:, 0] > reach[:-1]])
    return np.column_stack([spans[new, 0], reach[np.append(np.flatnonzero(new)[1:], len(spans)) - 1]])


def _search(docs: DataFrame, phrases: Phrases) -> DataFrame:
    """Add one block's occurrences to the last three columns: n_words, hit_words, hit_items."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text", SHARD_BYTES):
                words, first = word_hashes(data, offsets, IS_WORD)
                window, position = phrases.occurrences(words, first)
                spans, items = rows.column(rows.num_columns - 2).to_pylist(), rows.column(rows.num_columns - 1).to_pylist()
                text = np.searchsorted(first, position, "right") - 1
                order = np.argsort(text, kind="stable")
                bounds = np.flatnonzero(np.diff(text[order], prepend=-1, append=-1)) if len(order) else []
                for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                    own, i = order[a:b], text[order[a]]
                    begin = position[own] - first[i]
                    found = np.column_stack([begin, begin + phrases.lengths[window[own]]])
                    spans[i] = _merged(np.concatenate([found, np.array(spans[i] or [], np.int64).reshape(-1, 2)])).tolist()
                    new = {str(x) for w in set(window[own].tolist()) for x in phrases.items[w] if x is not None}
                    items[i] = sorted(new | set(items[i] or []))
                yield pa.RecordBatch.from_arrays(
                    [
                        *rows.columns[:-3],
                        pa.array(np.diff(first), pa.int64()),
                        pa.array(spans, pa.list_(pa.list_(pa.int64()))),
                        pa.array(items, pa.list_(pa.string())),
                    ],
                    rows.schema.names,
                )

    return docs.mapInArrow(run, docs.schema)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, width: int = 13) -> DataFrame:
    """Find every benchmark window of ``width`` words in every document.

    Words are runs of ASCII letters and digits and of characters from U+0080
    on, A-Z lower-cased. An item of fewer words, but not none, is one window.
    Adds to the columns of ``docs`` (columns of these names are replaced)
    ``n_words``, ``hit_words`` (merged [start, end) word ranges inside
    occurrences) and ``hit_items`` (ids of the items with occurring windows,
    sorted as strings; null ids are left out). A null text has no words.

    The benchmark is a set of queries sent to every task in blocks of at most
    8 MB of text (one longer item is a block by itself), one pass over the
    texts per block, so its size is not limited.
    """
    size = F.coalesce(F.sum(F.octet_length("text")), F.lit(0))
    n_blocks = 1 + benchmark.agg(size).first()[0] // BLOCK_BYTES
    kept = docs.drop("n_words", "hit_words", "hit_items")
    found = kept.select(
        "*",
        F.lit(None).cast("long").alias("n_words"),
        F.lit(None).cast("array<array<long>>").alias("hit_words"),
        F.lit(None).cast("array<string>").alias("hit_items"),
    )
    for block in range(n_blocks):
        mine = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        items = [tuple(r) for r in benchmark.select("item_id", "text").where(mine).collect()]
        found = _search(found, Phrases(items, width))
    return found


def contamination(hits: DataFrame, percent: int = 5) -> DataFrame:
    """Judge documents by their hits: adds ``n_hit``, ``n_items``, ``items_sha256``
    and ``contaminated``, true when at least ``percent`` of the words are hit."""
    n_hit = F.aggregate(F.coalesce("hit_words", F.array()), F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    items = F.coalesce("hit_items", F.array().cast("array<string>"))
    return (
        hits.withColumn("n_hit", n_hit)
        .withColumn("n_items", F.size(items).cast("long"))
        .withColumn("items_sha256", F.sha2(F.array_join(items, ","), 256))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words")))
    )


def without_spans(hits: DataFrame) -> DataFrame:
    """Cut the hit words out of ``text``, with what stands between the words of a span."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = batch.column(at).to_pylist()
            for i, spans in enumerate(batch.column(batch.schema.get_field_index("hit_words")).to_pylist()):
                if spans:
                    raw = np.frombuffer(texts[i].encode(), np.uint8)
                    starts, ends, _ = word_ranges(raw, np.array([0, len(raw)]), IS_WORD)
                    keep = np.ones(len(raw), bool)
                    for a, b in spans:
                        keep[starts[a] : ends[b - 1]] = False
                    texts[i] = raw[keep].tobytes().decode()
            columns = list(batch.columns)
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return hits.mapInArrow(run, hits.schema)
