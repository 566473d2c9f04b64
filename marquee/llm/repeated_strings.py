"""Removal of long byte strings that repeat anywhere in a corpus.

Texts are cut into contexts around sampled anchors, so that all occurrences of
a long string lie in contexts of equal anchors. Contexts that are equal as a
whole are found by hash. The others meet in buckets, where repeats are read
from a Burrows-Wheeler transform: strings grow backwards, breadth first, and
each round finds where neighbouring suffixes have one byte more in common, up
to the minimum length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import keeps_columns
from marquee.llm.hashing import StringHashes, text_slices, window_minima
from marquee.session import job_folder

# Shares of a string's length that its anchor takes: first short, then longer for anchors that too many contexts have.
ANCHORS = (0.16, 0.97, 1)
BUCKET_BYTES = 1 << 19
CONTEXTS_PER_ANCHOR = 1000


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of a byte-valued text sorted by their first ``depth`` symbols at least."""
    order, known = text.astype(np.int64), 1
    while True:
        # As many neighbouring ranks as fit a 64-bit key are compared at once.
        base = int(order.max()) + 2
        times = 62 // base.bit_length()
        key = np.zeros(len(text), np.int64)
        for i in range(times):
            key *= base
            key[: max(0, len(text) - i * known)] += order[i * known :] + 1
        known *= times
        rows = np.argsort(key)
        order[rows] = np.cumsum(np.concatenate([[0], np.diff(key[rows]) != 0]))
        if known >= depth or order[rows[-1]] == len(text) - 1:
            return rows


def repeated_suffixes(text: np.ndarray, length: int) -> np.ndarray:
    """Starts of the strings of ``length`` symbols that start elsewhere in ``text`` too.

    The text's parts each end with a 0; starts of strings across one mean nothing.
    Intervals of sorted suffixes with a common prefix are extended backwards
    by each symbol that precedes them. An interval whose end is new bounds a
    common prefix of exactly the current length; ends that no round up to
    ``length`` has reached lie between suffixes with more in common.
    """
    n = len(text)
    rows = suffix_order(text, length)
    last = text[rows - 1].astype(np.int64)
    bits = range(int(text.max()).bit_length() - 1, -1, -1)
    levels, symbols = [], last
    for bit in bits:
        ones = symbols >> bit & 1 == 1
        levels.append(np.concatenate([[0], np.cumsum(~ones)]))
        symbols = np.concatenate([symbols[~ones], symbols[ones]])
    # In the tree's last order equal symbols stand together: where each begins there, and among the suffixes.
    values, first = np.unique(symbols, return_index=True)
    shift = np.zeros(int(values.max()) + 1, np.int64)
    shift[values] = np.concatenate([[0], np.cumsum(np.bincount(last))])[values] - first

    bounded = np.zeros(n + 1, bool)
    bounded[[0, n]] = True
    low, high = np.zeros(1, np.int64), np.full(1, n)
    for _ in range(length):
        symbol = np.zeros(len(low), np.int64)
        for zeros in levels:
            a, b = zeros[low], zeros[high]
            c, d = low - a + zeros[-1], high - b + zeros[-1]
            left, right = a < b, c < d
            low, high = np.concatenate([a[left], c[right]]), np.concatenate([b[left], d[right]])
            symbol = np.concatenate([symbol[left] * 2, symbol[right] * 2 + 1])
        low, high = low + shift[symbol], high + shift[symbol]
        new = ~bounded[high]
        low, high = low[new], high[new]
        if not len(low):
            break
        bounded[high] = True
    return np.sort(rows[~bounded[:-1] | ~bounded[1:]])


def anchored_contexts(texts: DataFrame, length: int, anchor_length: int) -> DataFrame:
    """Cut each text's strings of ``length`` bytes into runs with a common anchor.

    A string's anchor is its substring of ``anchor_length`` bytes with the
    smallest hash, so equal strings have equal anchors. ``texts`` has doc_id,
    text_key, offset (where the text begins in its document) and text.
    Returns one row per run: doc_id, text_key, anchor, start and n_starts of
    its strings, and context, a hash of all their bytes.
    """
    names = ["doc_id", "text_key", "anchor", "start", "n_starts", "context"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                hashes = StringHashes(data)
                grams = hashes.grams(anchor_length)
                anchor = window_minima(grams, length - anchor_length + 1)
                text = np.repeat(np.arange(rows.num_rows), np.diff(offsets))[: len(anchor)]
                inside = np.flatnonzero(offsets[text + 1] - np.arange(len(anchor)) >= length)
                if not len(inside):
                    continue
                anchor, text = anchor[inside], text[inside]
                first = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
                start, count = inside[first], np.diff(np.append(first, len(inside)))
                own = text[first]
                context = hashes.ranges(start, start + count - 1 + length)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0).take(pa.array(own)),
                        rows.column(1).take(pa.array(own)),
                        pa.array(grams[anchor[first]].view(np.int64)),
                        pa.array(start - offsets[own] + rows.column(2).to_numpy()[own]),
                        pa.array(count.astype(np.int64)),
                        pa.array(context.view(np.int64)),
                    ],
                    names,
                )

    return texts.select("doc_id", "text_key", "offset", "text").mapInArrow(run, ", ".join(f"{n} long" for n in names))


SPANS = ["doc_id", "text_key", "start", "end"]


def _bucket_repeats(length: int):
    """The spans of repeated strings among the contexts of a bucket, as a function of its table."""

    def run(table: pa.Table) -> pa.Table:
        contexts = table.column("text").to_pylist()
        sizes = np.array([len(c) + 1 for c in contexts])
        first = np.cumsum(sizes) - sizes
        text = np.frombuffer(b"\0".join(contexts) + b"\0", np.uint8).astype(np.int64) + 1
        text[first + sizes - 1] = 0
        start = repeated_suffixes(text, length)
        own = np.searchsorted(first, start, "right") - 1
        start = start[start + length < first[own] + sizes[own]]
        begins = np.diff(start, prepend=-2) != 1  # strings that start side by side make one span
        end = start[np.append(begins[1:], True)[: len(start)]] + length
        start = start[begins]
        own = np.searchsorted(first, start, "right") - 1
        shift = table.column("offset").to_numpy()[own] - first[own]
        owner = table.select(SPANS[:2]).take(pa.array(own))
        return owner.append_column("start", pa.array(start + shift)).append_column("end", pa.array(end + shift))

    return run


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Spans of bytes (doc_id, text_key, start, end) covered by repeated strings; they may overlap.

    ``docs`` has doc_id, text and text_key, a hash of the text. An anchor with
    more contexts than a bucket should hold has them cut again around longer
    anchors; the longest anchor is the whole string, which leaves nothing to
    compare.
    """
    spark, folder = docs.sparkSession, job_folder(docs.sparkSession, "repeated-strings")
    texts = docs.select("doc_id", "text_key", F.lit(0).cast("long").alias("offset"), "text")
    place = ["doc_id", "text_key", "start", "n_starts"]
    end = F.col("start") + F.col("n_starts") + (length - 1)
    spans = None
    for share in ANCHORS:
        own = f"{folder}/{share}"
        anchored_contexts(texts, length, int(share * length)).write.parquet(f"{own}/contexts")
        contexts = spark.read.parquet(f"{own}/contexts")
        contexts.groupBy("anchor", "context").agg(
            F.count("*").alias("n"), *(F.first(c).alias(c) for c in place)
        ).write.parquet(f"{own}/distinct")
        distinct = spark.read.parquet(f"{own}/distinct")
        equal = contexts.join(distinct.where("n > 1").select("anchor", "context"), ["anchor", "context"])
        found = equal.select("doc_id", "text_key", "start", end.alias("end"))
        spans = found if spans is None else spans.unionAll(found)

        anchors = distinct.groupBy("anchor").agg(F.count("*").alias("n_contexts")).where("n_contexts > 1")
        distinct.join(anchors, "anchor").select("anchor", "n_contexts", *place).write.parquet(f"{own}/open")
        unequal = spark.read.parquet(f"{own}/open")
        few = F.col("n_contexts") <= CONTEXTS_PER_ANCHOR
        size, many = unequal.agg(F.sum(F.when(few, F.col("n_starts") + length)), F.count(F.when(~few, 1))).first()

        def with_bytes(rows: DataFrame, *columns) -> DataFrame:
            """The bytes of contexts, as texts of their own."""
            text = F.substring(F.col("text").cast("binary"), F.col("start") + 1, F.col("n_starts") + (length - 1))
            joined = docs.join(rows.select(*place, *columns), ["doc_id", "text_key"])
            return joined.select("doc_id", "text_key", F.col("start").alias("offset"), text.alias("text"), *columns)

        if size:
            bucket = F.pmod(F.xxhash64("anchor"), F.lit(1 + size // BUCKET_BYTES)).alias("bucket")
            buckets = with_bytes(unequal.where(few).withColumn("bucket", bucket), "bucket").groupBy("bucket")
            buckets.applyInArrow(_bucket_repeats(length), ", ".join(f"{c} long" for c in SPANS)).write.parquet(f"{own}/found")
            spans = spans.unionAll(spark.read.parquet(f"{own}/found"))
        if not many:
            break
        texts = with_bytes(unequal.where(~few))
    return spans


@keeps_columns("text_key", "starts", "ends")
def remove_repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also starts anywhere else.

    Texts are compared as UTF-8 bytes, within and between documents; strings
    never cross documents and are judged on the input, not on what is left.

    Adds ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept``, the remaining bytes, to the columns of ``docs`` (columns of
    these names are replaced). Cuts may fall inside a character, so the rest
    is binary. A null text has no bytes. The texts stay cached on the
    executors' disks until the session ends or clears its cache.
    """
    names = ["n_bytes", "n_removed", "n_spans", "kept"]
    # Texts are joined with spans several times: laid out once by their key, they are shuffled once.
    n_parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.drop(*names).withColumn("text_key", F.xxhash64("text"))
    keyed = keyed.repartition(n_parts, "doc_id", "text_key").persist(StorageLevel.DISK_ONLY)
    spans = repeated_spans(keyed.select("doc_id", "text_key", "text"), length)
    by_text = spans.groupBy("doc_id", "text_key").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")
    )
    joined = keyed.join(by_text, ["doc_id", "text_key"], "left").select(*docs.drop(*names).columns, "starts", "ends")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                *columns, starts, ends = rows.columns
                results = []
                for i, (a, b) in enumerate(zip(starts.to_pylist(), ends.to_pylist(), strict=True)):
                    own = data[offsets[i] : offsets[i + 1]]
                    covers = np.zeros(len(own) + 1, np.int64)
                    np.add.at(covers, a or [], 1)
                    np.add.at(covers, b or [], -1)
                    removed = np.cumsum(covers[:-1]) > 0
                    runs = int(np.count_nonzero(np.diff(removed, prepend=False) & removed))
                    results.append((len(own), int(removed.sum()), runs, own[~removed].tobytes()))
                types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                added = [pa.array(c, t) for c, t in zip(zip(*results, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([*columns, *added], [*rows.schema.names[:-2], *names])

    empty = [F.lit(0).cast("long").alias(n) for n in names[:3]]
    schema = keyed.drop("text_key").select("*", *empty, F.lit(b"").alias("kept")).schema
    return joined.mapInArrow(run, schema)
