"""Ingestion jobs over the service's recorded inputs.

Each job takes a session and the folder holding the tables and returns a
DataFrame; jobs with a "write" step take an output folder as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import ingest
from marquee.operators.assignments import current_assignments, unknown_user_views
from marquee.operators.audience import VIEW_COLUMNS
from marquee.operators.sinks import write_table
from marquee.session import job_folder
from marquee.operators.store import presence_key_import as split_presence_keys
from marquee.sources.tables import read_table
from marquee.sources.text_files import read_text_lines


def header_filter(spark: SparkSession, root: str) -> DataFrame:
    """Rating lines without the CSV header lines (carriage returns removed)."""
    lines = read_table(spark, root, "rating_lines")
    return ingest.header_filter(lines).select("line_id", "file", "line_no", "value")


def parsed_rating_lines(spark: SparkSession, root: str) -> DataFrame:
    """Rating lines without headers, parsed and marked valid or rejected."""
    return ingest.parse_rating_lines(ingest.header_filter(read_table(spark, root, "rating_lines")))


def _decode_once(spark: SparkSession, decoded: DataFrame, out: str, quarantine) -> DataFrame:
    """Write every decoded row once, then the quarantine from that copy.

    The decode runs a single time; the caller's result and the quarantine
    are both read from the written table. The raw text is kept only on
    rejected rows, so the copy is the size of the typed columns, not of the
    input.
    """
    write_table(decoded.withColumn("value", F.when(~F.col("valid"), F.col("value"))), f"{out}/decoded")
    written = spark.read.parquet(f"{out}/decoded")
    write_table(quarantine(written), f"{out}/quarantine")
    return written


def rating_line_parse(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every non-header rating line with user, movie and rating, or rejected.

    Rejected lines go to ``<out>/quarantine`` with file, line number, raw
    text and reason (``out`` defaults to a new folder under the checkpoint
    root).
    """
    out = out or job_folder(spark, "rating_line_parse")
    parsed = _decode_once(spark, parsed_rating_lines(spark, root), out, ingest.rating_line_quarantine)
    return parsed.select("line_id", "user_id", "movie_id", "rating", "valid")


def ratings(spark: SparkSession, root: str) -> DataFrame:
    """The typed ratings table from the recorded rating lines."""
    return ingest.valid_ratings(parsed_rating_lines(spark, root))


def ratings_file_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings CSV files in ``folder`` as ``file, line_no, value`` rows."""
    return read_text_lines(spark, folder)


def ratings_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed lines (valid or not) of the ratings CSV files in ``folder``.

    ``line_id`` is a 64-bit hash of (file, line_no), stable across reruns.
    """
    lines = read_text_lines(spark, folder).withColumn(
        "line_id", F.xxhash64("file", "line_no")
    )
    return ingest.parse_rating_lines(ingest.header_filter(lines))


def ratings_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load ratings, setting malformed lines aside.

    Writes ``<out>/ratings`` and ``<out>/quarantine`` (by default under a
    new folder of the checkpoint root) and returns the written ratings.
    """
    parsed = parsed_rating_lines(spark, root)
    out = out or job_folder(spark, "ratings_ingest")
    write_table(ingest.valid_ratings(parsed), f"{out}/ratings")
    write_table(ingest.rating_line_quarantine(parsed), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/ratings")


def ratings_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each user's latest rating of each movie, from the ratings files and the ratings topic.

    Written to ``out`` (by default a new folder under the checkpoint root),
    replacing the older version, and returned as written.
    """
    events = ingest.decode_rating_events(read_table(spark, root, "rating_messages"))
    out = out or job_folder(spark, "ratings_refresh")
    write_table(ingest.latest_ratings(parsed_rating_lines(spark, root), events), out)
    return spark.read.parquet(out)


def vector_file_scan(spark: SparkSession, root: str, dims: int = 16, out: str | None = None) -> DataFrame:
    """Every vector line as ``line_id, features, valid``; rejected lines go
    to ``<out>/quarantine`` with their raw text."""
    out = out or job_folder(spark, "vector_file_scan")
    parsed = ingest.parse_vector_lines(read_table(spark, root, "vector_lines"), dims)
    return _decode_once(spark, parsed, out, ingest.vector_line_quarantine).select("line_id", "features", "valid")


def vectors(spark: SparkSession, root: str, dims: int = 16) -> DataFrame:
    """Valid vectors ``line_id, features``, repeated lines kept."""
    return ingest.valid_vectors(ingest.parse_vector_lines(read_table(spark, root, "vector_lines"), dims))


def view_event_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every itemViews message decoded, with a ``valid`` flag; rejected
    messages go to ``<out>/quarantine`` with their raw value."""
    out = out or job_folder(spark, "view_event_ingest")
    decoded = ingest.decode_views(read_table(spark, root, "view_messages"))
    return _decode_once(spark, decoded, out, ingest.message_quarantine).select(*VIEW_COLUMNS, "valid")


def rating_event_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every ratings message decoded, with a ``valid`` flag; rejected
    messages go to ``<out>/quarantine`` with their raw value."""
    out = out or job_folder(spark, "rating_event_ingest")
    decoded = ingest.decode_rating_events(read_table(spark, root, "rating_messages"))
    return _decode_once(spark, decoded, out, ingest.message_quarantine).select(
        "partition", "offset", "arrival", "ts_raw", "user_id", "item_id", "rating", "valid"
    )


def presence_key_import(spark: SparkSession, root: str) -> DataFrame:
    """Presence marks of the key-value dump, split into their parts."""
    return split_presence_keys(read_table(spark, root, "kv_snapshot"))


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows examined and rejected per input source.

    Each source's counts are one aggregate with conditional counts, so every
    input is scanned and decoded once.
    """

    def summary(df: DataFrame, source: str) -> DataFrame:
        return df.agg(
            F.lit(source).alias("source"),
            F.count(F.lit(1)).alias("total"),
            F.count(F.when(~F.col("valid"), 1)).alias("rejected"),
        )

    # One pass over the views gives both their rejects and the unknown users.
    current = current_assignments(read_table(spark, root, "segment_writes")).select("user_id", "cluster_id")
    views = ingest.decode_views(read_table(spark, root, "view_messages")).join(current, "user_id", "left")
    view_counts = views.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(~F.col("valid"), 1)).alias("undecodable"),
        F.count(F.when(F.col("valid"), 1)).alias("valid"),
        F.count(F.when(F.col("valid") & F.col("cluster_id").isNull(), 1)).alias("unknown"),
    )
    view_rows = view_counts.select(
        F.inline(
            F.array(
                F.struct(F.lit("view_messages").alias("source"), F.col("messages").alias("total"),
                         F.col("undecodable").alias("rejected")),
                F.struct(F.lit("unknown_viewers").alias("source"), F.col("valid").alias("total"),
                         F.col("unknown").alias("rejected")),
            )
        )
    )
    parts = [
        summary(parsed_rating_lines(spark, root), "rating_lines"),
        summary(ingest.parse_vector_lines(read_table(spark, root, "vector_lines")), "vector_lines"),
        summary(ingest.decode_rating_events(read_table(spark, root, "rating_messages")), "rating_messages"),
        view_rows,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rating_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rating lines with file, line number, raw text and reason."""
    return ingest.rating_line_quarantine(parsed_rating_lines(spark, root))


def view_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Views set aside: undecodable messages, and valid views by users with
    no current segment, each with its raw value and a reason."""
    decoded = ingest.decode_views(read_table(spark, root, "view_messages"))
    current = current_assignments(read_table(spark, root, "segment_writes"))
    bad = decoded.where(~F.col("valid")).withColumn("reason", F.lit("undecodable"))
    unknown = unknown_user_views(decoded.where("valid"), current).withColumn("reason", F.lit("unknown_user"))
    cols = ["partition", "offset", "arrival", F.col("value").alias("raw"), "reason"]
    return bad.select(*cols).unionByName(unknown.select(*cols))
