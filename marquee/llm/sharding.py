"""Sharding by histogram sort.

Documents are ordered by a hash of their text, so copies stand together.
Shard boundaries are found before any row moves: bytes below candidate keys
are counted exactly, the counts pick narrower candidates around each ideal
boundary, and so on until a boundary is close enough. Then each row is
exchanged once, straight to its place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import keeps_columns
from marquee.session import job_folder

STEP_BITS = 8
LANES = 1024


@dataclass
class _Split:
    """A boundary being narrowed down, among the rows of ``part``.

    ``edge`` is the best key found so far, ``off`` bytes from the target; a
    better one lies among the keys that start with ``prefix``, which hold
    ``rows`` rows and have ``below`` bytes below them.
    """

    target: int
    part: int = 0
    prefix: int = 0
    rows: int = 0
    below: int = 0
    edge: int = 0
    off: float = float("inf")


def _narrow(sizes: DataFrame, key: str, splits: list[_Split], allowed: float) -> None:
    """Find the keys below which the splits' target bytes lie, within ``allowed`` bytes.

    Each round counts the bytes below 256 candidate keys around every split
    that is still open. A split stays further off where one key holds more
    bytes than allowed; ``prefix`` is then that key.
    """
    live = splits
    for low_bits in range(64 - STEP_BITS, -1, -STEP_BITS):
        first = low_bits + STEP_BITS == 64
        among = sizes if first else sizes.where(
            F.shiftright(key, low_bits + STEP_BITS).isin(sorted({s.prefix for s in live}))
        )
        digits = F.shiftright(key, low_bits).alias("digits")
        counts: dict[tuple, list] = {}
        for part, value, size, rows in among.groupBy("part", digits).agg(F.sum("size"), F.count("*")).collect():
            counts.setdefault((part, 0 if first else value >> STEP_BITS), []).append((value, size, rows))
        for split in live:
            below = split.below
            for value, size, rows in sorted(counts.get((split.part, split.prefix), [])):
                for edge, at in ((value << low_bits, below), (value + 1 << low_bits, below + size)):
                    if edge < 1 << 63 and abs(at - split.target) < split.off:
                        split.edge, split.off = edge, abs(at - split.target)
                if below + size > split.target:
                    split.prefix, split.below, split.rows = value, below, rows
                    break
                below += size
        live = [s for s in live if s.off > allowed and s.rows != 1]
        if not live:
            break


def splitters(sizes: DataFrame, n_shards: int, tolerance: float) -> list[tuple[int, int | None]]:
    """Boundaries (text key, doc_id) that cut ``sizes`` into shards of near-equal bytes.

    ``sizes`` has text_key, doc_id and size. A boundary falls between two
    groups of equal texts (its doc_id is then null) if one does within
    ``tolerance`` of a mean shard's bytes, otherwise inside the group.
    """
    total = sizes.agg(F.sum("size")).first()[0]
    if not total:
        return []
    allowed = tolerance * total / n_shards
    splits = [_Split(total * i // n_shards) for i in range(1, n_shards)]
    _narrow(sizes.withColumn("part", F.lit(0)), "text_key", splits, allowed)
    inside = {i: _Split(s.target - s.below, part=s.prefix) for i, s in enumerate(splits) if s.off > allowed and s.rows > 1}
    if inside:
        groups = sorted({s.part for s in inside.values()})
        own = sizes.where(F.col("text_key").isin(groups)).withColumn("part", F.col("text_key"))
        _narrow(own, "doc_id", list(inside.values()), allowed)
    return [(inside[i].part, inside[i].edge) if i in inside else (s.edge, None) for i, s in enumerate(splits)]


@keeps_columns("text_key", "lane", "lane_start")
def assign_shards(docs: DataFrame, n_shards: int = 24, tolerance: float = 0.02) -> DataFrame:
    """Put every document into one of ``n_shards`` shards of near-equal bytes.

    A document's ``size`` is its UTF-8 bytes plus 8 (a null text has none).
    Equal texts share a shard, unless their group is so large that a boundary
    must fall inside it. Adds ``size``, ``text_crc32`` (0 for no text),
    ``shard`` and ``slot``, the document's place in its shard, gapless from 0,
    to the columns of ``docs`` (columns of these names are replaced).
    """
    spark = docs.sparkSession
    keyed = docs.drop("size", "text_crc32", "shard", "slot").select(
        "*",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text").cast("binary"), F.lit("").cast("binary"))).alias("text_crc32"),
        F.xxhash64("text").alias("text_key"),
    )
    folder = job_folder(spark, "shards")
    keyed.select("text_key", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc_id"), "size").write.parquet(folder)
    sizes = spark.read.parquet(folder)
    bounds = splitters(sizes, n_shards, tolerance)

    def place(rows: DataFrame) -> DataFrame:
        """Shard, and lane: an even part of the shard in which places are counted."""
        doc_id, after = F.coalesce("doc_id", F.lit(-(1 << 63))), F.lit(0)
        for key, split_id in bounds:
            passed = F.col("text_key") >= key
            if split_id is not None:
                passed = (F.col("text_key") > key) | ((F.col("text_key") == key) & (doc_id >= split_id))
            after = after + passed.cast("int")
        return rows.withColumn("shard", after).withColumn("lane", F.pmod(F.xxhash64(doc_id, "text_key"), F.lit(LANES)))

    before = "sum(n) OVER (PARTITION BY shard ORDER BY lane ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    lanes = place(sizes).groupBy("shard", "lane").agg(F.count("*").alias("n")).select(
        "shard", "lane", F.expr(f"coalesce({before}, 0)").alias("lane_start")
    )
    in_lane = F.expr("row_number() OVER (PARTITION BY shard, lane ORDER BY text_key, doc_id) - 1")
    return (
        place(keyed)
        .withColumn("slot", in_lane)
        .join(F.broadcast(lanes), ["shard", "lane"])  # at most 1,024 rows per shard
        .withColumn("slot", (F.col("slot") + F.col("lane_start")).cast("long"))
        .drop("lane", "lane_start", "text_key")
    )
