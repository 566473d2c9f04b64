"""Near-duplicate documents: MinHash candidates, confirmed on full shingle sets.

Each set of word shingles gets a one-permutation MinHash signature: one hash
per shingle, the smallest kept in each bin, empty bins filled by optimal
densification. Bands of bins are the buckets. A bucket first links its members
to three of them only, which joins most groups with few comparisons. Where the
members still belong to several groups, all of them are compared, whatever the
size of the bucket: in blocks, each pair of blocks as one matrix product. Every
link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.hashing import mix, shingle_hashes, text_slices, word_hashes
from marquee.session import job_folder

IS_WORD = np.ones(256, bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False

BANDS, ROWS = 30, 5
BINS = BANDS * ROWS
# Shingles in a block of sets that one task holds; each set counts as so many more, which bounds a block's rows too.
BLOCK_SHINGLES, SHINGLES_PER_ROW = 1 << 18, 1 << 8
# Shingles that a matrix product takes at once.
COLUMNS = 1 << 12
# Donor bins by attempt: where an empty bin looks for a value, at random but alike for all sets.
DONORS = np.random.default_rng(9).integers(0, BINS, (4096, BINS))


def shingle_sets(batch: pa.RecordBatch, text: str, width: int) -> Iterator[tuple]:
    """(rows, sorted distinct shingle hashes of each row) for runs of a batch."""
    for rows, data, offsets in text_slices(batch, text):
        values, first = shingle_hashes(*word_hashes(data, offsets, IS_WORD), width)
        yield rows, [np.unique(values[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]


def minhash(values: np.ndarray) -> np.ndarray:
    """The signature of one non-empty set of sorted hashes: a value per bin."""
    bins = (values >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)
    first = np.flatnonzero(np.diff(bins, prepend=np.uint64(BINS)))
    filled, signature = np.zeros(BINS, bool), np.zeros(BINS, np.uint64)
    filled[bins[first]], signature[bins[first]] = True, values[first]
    empty = np.flatnonzero(~filled)
    for donors in DONORS:
        if not len(empty):
            break
        found = filled[donors[empty]]
        signature[empty[found]] = signature[donors[empty[found]]]
        empty = empty[~found]
    return signature


def band_keys(signature: np.ndarray) -> np.ndarray:
    """The bucket keys of a signature, one per band."""
    key = np.arange(BANDS, dtype=np.uint64)
    for column in signature.reshape(BANDS, ROWS).T:
        key = mix(key * np.uint64(31) + column)
    return key.view(np.int64)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """Per row: doc_id, n_shingles, set_a and set_b (together a 128-bit hash of
    the set) and bands, the bucket keys; an empty set has null keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, sets in shingle_sets(batch, "text", width):
                hashes = [(mix(s).sum(), mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum()) if len(s) else (None, None) for s in sets]
                a, b = (pa.array([None if x is None else int(x.view(np.int64)) for x in c], pa.int64()) for c in zip(*hashes, strict=True))
                bands = pa.array([band_keys(minhash(s)) if len(s) else None for s in sets], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(map(len, sets), pa.int64()), a, b, bands],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
    )


def candidate_pairs(sets: DataFrame, folder: str) -> DataFrame:
    """Distinct pairs (a, b), a < b, of each bucket's members with its smallest, largest and busiest member.

    The busiest member is the one whose buckets hold the most rows: where many
    documents are edits of one text, that text, to which all of them are close.
    """
    buckets = sets.select(F.explode("bands").alias("bucket"), F.col("node"))
    ends = (
        buckets.groupBy("bucket")
        .agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("size"))
        .where("low < high")
    )
    buckets.join(ends, "bucket").write.parquet(f"{folder}/buckets")
    shared = sets.sparkSession.read.parquet(f"{folder}/buckets")
    busy = shared.groupBy("node").agg(F.sum("size").alias("rows"))
    hubs = shared.join(busy, "node").groupBy("bucket").agg(F.max(F.struct("rows", "node"))["node"].alias("hub"))
    centre = F.explode(F.array_distinct(F.array("low", "high", "hub")))
    return (
        shared.join(hubs, "bucket")
        .select("node", centre.alias("centre"))
        .where("node != centre")
        .select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b"))
        .distinct()
    )


def full_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """The shingles of the documents in ``nodes`` (node), as (node, shingles)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, sets in shingle_sets(batch, "text", width):
                values = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([rows.column(0), values], ["node", "shingles"])

    wanted = nodes.select(F.col("node").alias("doc_id")).distinct()
    return docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").mapInArrow(run, "node long, shingles array<long>")


def confirmed_pairs(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets have at least ``percent`` of their union in common."""
    sets = full_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("node")), width)
    both = (
        pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b")
        .join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
    )
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (
        both.select("a", "b", shared.alias("shared"), (F.size("of_a") + F.size("of_b")).alias("total"))
        .where(100 * F.col("shared") >= percent * (F.col("total") - F.col("shared")))
        .select("a", "b")
    )


def blocks_of_mixed_buckets(sets: DataFrame, groups: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Blocks of similar nodes, and which blocks to compare so that no pair is left out.

    Concerns the buckets whose members belong to several components. Each of
    their nodes gets one block, inside the largest of its buckets, so two nodes
    that share many buckets are compared once. A component that fills blocks
    has them to itself, and these aren't compared with each other.

    Returns (block, node, component), and the pairs of blocks (x, y), x <= y,
    that have members in the same bucket.
    """
    spark = sets.sparkSession
    members = spark.read.parquet(f"{folder}/buckets").select("bucket", "node")
    members = members.join(groups, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    mixed = members.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size")
    ).where("low < high")
    members.join(mixed.select("bucket", "size"), "bucket").write.parquet(f"{folder}/mixed")
    mixed = spark.read.parquet(f"{folder}/mixed")

    homes = mixed.groupBy("node", "component").agg(F.max(F.struct("size", "bucket"))["bucket"].alias("home"))
    homes = homes.join(sets.groupBy("node").agg(F.sum("n_shingles").alias("n_shingles")), "node")
    parts = homes.groupBy("home", "component").agg(F.sum(F.col("n_shingles") + SHINGLES_PER_ROW).alias("size"))
    parts = parts.withColumn("alone", F.when(F.col("size") > BLOCK_SHINGLES // 2, F.col("component")))
    size = F.sum("size").over(Window.partitionBy("home", "alone"))
    parts = parts.select("home", "component", "alone", F.ceil(size / BLOCK_SHINGLES).alias("n_blocks"))
    block = F.xxhash64("home", "alone", F.pmod(F.xxhash64("node"), "n_blocks"))
    homes.join(parts, ["home", "component"]).select(block.alias("block"), "node", "component", "alone").write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")

    met = mixed.select("bucket", "node").join(blocks, "node").select("bucket", F.col("block").alias("x"), "alone").distinct()
    others = met.select("bucket", F.col("x").alias("y"), F.col("alone").alias("other"))
    pairs = met.join(others, "bucket").where("x <= y AND coalesce(alone != other, true)").select("x", "y").distinct()
    return blocks.drop("alone"), pairs


def shared_counts(of_a: list[np.ndarray], of_b: list[np.ndarray], values: np.ndarray) -> np.ndarray:
    """How many of ``values`` (sorted) each set of ``of_a`` has in common with each of ``of_b``."""
    counts = np.zeros((len(of_a), len(of_b)))
    sides = [(np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets]), len(sets)) for sets in (of_a, of_b)]
    for start in range(0, len(values), COLUMNS):
        columns = values[start : start + COLUMNS]
        tables = []
        for own, row, n in sides:
            at = np.minimum(np.searchsorted(columns, own), len(columns) - 1)
            found = columns[at] == own
            table = np.zeros((n, len(columns)), np.float32)
            table[row[found], at[found]] = 1
            tables.append(table)
        counts += tables[0] @ tables[1].T
    return counts


def joined(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes, the smallest that the links ``a[i]`` to ``b[i]`` reach from it."""
    lowest = np.arange(n)
    while True:
        lower = lowest.copy()
        np.minimum.at(lower, a, lowest[b])
        np.minimum.at(lower, b, lowest[a])
        if (lower == lowest).all():
            return lowest
        lowest = lower


def links_between_blocks(percent: int) -> Callable[[pa.Table], pa.Table]:
    """A function that compares all sets of block ``x`` with all of block ``y``.

    It returns links (a, b) between components: not one for each close pair,
    but enough to join all components that close pairs join.
    """

    def run(rows: pa.Table) -> pa.Table:
        lists = rows["shingles"].combine_chunks()
        values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
        block, sizes = rows["block"].to_numpy(), np.diff(ends)
        x, y = (np.flatnonzero(block == rows[side][0].as_py()) for side in ("x", "y"))
        of_x, of_y = ([values[ends[i] : ends[i + 1]] for i in side] for side in (x, y))
        if rows["x"][0] == rows["y"][0]:
            common, n = np.unique(np.concatenate(of_x), return_counts=True)
            common = common[n > 1]  # what a single set has tells nothing about pairs
        else:
            common = np.intersect1d(np.concatenate(of_x), np.concatenate(of_y))
        shared = shared_counts(of_x, of_y, common)
        names, group = np.unique(rows["component"].to_numpy(), return_inverse=True)
        close = (shared > 0) & (100 * shared >= percent * (sizes[x][:, None] + sizes[y] - shared))
        i, j = np.nonzero(close & (group[x][:, None] != group[y]))
        lowest = joined(len(names), group[x[i]], group[y[j]])
        moved = np.flatnonzero(lowest != np.arange(len(names)))
        return pa.table({"a": names[moved], "b": names[lowest[moved]]})

    return run


def links_between_groups(docs: DataFrame, sets: DataFrame, groups: DataFrame, folder: str, width: int, percent: int) -> DataFrame:
    """Links (a, b) between the components of all close documents that share a bucket but not a component."""
    blocks, pairs = blocks_of_mixed_buckets(sets, groups, folder)
    sides = pairs.select("x", "y", F.explode(F.array_distinct(F.array("x", "y"))).alias("block"))
    rows = sides.join(blocks, "block").join(full_sets(docs, blocks, width), "node")
    return rows.select("x", "y", "block", "component", "shingles").groupBy("x", "y").applyInArrow(
        links_between_blocks(percent), "a long, b long"
    )


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by near-equal shingle sets.

    A document's set holds its distinct runs of ``width`` words (runs of
    characters other than ASCII white space, A-Z lower-cased). Documents are
    linked when the sets' intersection is at least ``percent`` of their
    union; groups are what links reach.

    Returns per row ``doc_id``, ``n_shingles``, ``component_id`` (smallest
    doc_id of its group) and ``kept`` (doc_id = component_id). A text without
    words, or null, is linked with nothing. Rows that repeat a doc_id count
    as one document that has all their texts.
    """
    folder = job_folder(docs.sparkSession, "near-duplicates")
    signatures(docs, width).write.parquet(f"{folder}/signatures")
    rows = docs.sparkSession.read.parquet(f"{folder}/signatures")
    # Equal sets are one node, named by their smallest doc_id.
    sets = (
        rows.where("set_a IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    )
    pairs = candidate_pairs(sets, folder).persist(StorageLevel.DISK_ONLY)
    links = confirmed_pairs(docs, pairs, width, percent)
    groups = connected_components(links)
    stars = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    groups = connected_components(stars.unionAll(links_between_groups(docs, sets, groups, folder, width, percent)))
    named = (
        sets.select("set_a", "set_b", "node")
        .join(groups, "node", "left")
        .select("set_a", "set_b", F.coalesce("component", "node").alias("component"))
    )
    component = F.coalesce("component", "doc_id")
    return (
        rows.join(named, ["set_a", "set_b"], "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
    )
