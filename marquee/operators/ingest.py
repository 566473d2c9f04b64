"""Decoding raw inputs into typed rows, marking each row valid or rejected.

Every decoder returns one row per input row with a ``valid`` flag, so callers
can split the result into a typed table and a quarantine without reading the
input twice. All checks are built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.numbers import (
    LOOSE_DECIMAL_PATTERN,
    finite,
    json_field_as_written,
    json_field_integer,
    json_field_is_number,
    json_field_text,
    strict_bigint,
    strict_double,
)
from marquee.functions.text import RATINGS_HEADER, strip_line_end, trim_json_space

# ---------------------------------------------------------------- ratings CSV


def header_filter(lines: DataFrame, header: str = RATINGS_HEADER) -> DataFrame:
    """Drop every line equal to the CSV header, wherever it is in a file.

    A trailing carriage return is part of the line end and is removed first.
    The comparison is exact, so a header behind a byte-order mark stays (and
    is rejected later by the parser).
    """
    return lines.withColumn("value", strip_line_end(F.col("value"))).where(
        F.col("value") != F.lit(header)
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Split rating lines on commas into user, movie and rating.

    ``lines`` is the output of :func:`header_filter`. A line is valid when it
    has at least three fields, the first two are ``-?[0-9]+`` within 64 bits
    and the third is a finite decimal number; later fields (the timestamp)
    are ignored. There is no quoting. Adds ``user_id``, ``movie_id``,
    ``rating`` (null when rejected), ``valid`` and ``reason``.
    """
    staged = with_computed(lines, "_f", F.split(F.col("value"), ",", -1))
    fields = F.col("_f")
    parsed = F.struct(
        F.size(fields).alias("n"),
        strict_bigint(F.try_element_at(fields, F.lit(1))).alias("user"),
        strict_bigint(F.try_element_at(fields, F.lit(2))).alias("movie"),
        strict_double(F.try_element_at(fields, F.lit(3))).alias("rating"),
    )
    p = F.col("_p")
    reason = (
        F.when(p["n"] < 3, F.lit("too_few_fields"))
        .when(p["user"].isNull(), F.lit("bad_user"))
        .when(p["movie"].isNull(), F.lit("bad_movie"))
        .when(p["rating"].isNull(), F.lit("bad_rating"))
    )
    return (
        with_computed(staged, "_p", parsed)
        .withColumn("reason", reason)
        .withColumn("valid", F.col("reason").isNull())
        .withColumn("user_id", F.when(F.col("valid"), p["user"]))
        .withColumn("movie_id", F.when(F.col("valid"), p["movie"]))
        .withColumn("rating", F.when(F.col("valid"), p["rating"]))
        .drop("_f", "_p")
    )


def valid_ratings(parsed: DataFrame) -> DataFrame:
    """The ratings table: valid rows only, repeats kept as separate rows."""
    return parsed.where("valid").select("line_id", "user_id", "movie_id", "rating")


def latest_ratings(parsed: DataFrame, events: DataFrame) -> DataFrame:
    """Each user's latest rating of each movie, from parsed lines and decoded events.

    Events are newer than lines and ordered by (arrival, partition, offset);
    lines by their fourth field in epoch seconds, oldest where it is none,
    then by ``line_id``.
    """
    field = F.try_element_at(F.split("value", ",", -1), F.lit(4))
    seconds = F.when(field.rlike("^[0-9]+\\z"), field.try_cast("bigint"))

    def version(from_topic: bool, *order: Column) -> Column:
        a, b, c = (x.cast("bigint") for x in order)
        return F.struct(F.lit(from_topic).alias("from_topic"), a.alias("a"), b.alias("b"), c.alias("c"), "rating").alias("version")

    of_line = version(False, seconds, F.col("line_id"), F.lit(0))
    of_event = version(True, F.unix_micros("arrival"), F.col("partition"), F.col("offset"))
    return (
        parsed.where("valid").select("user_id", "movie_id", of_line)
        .unionByName(events.where("valid").select("user_id", F.col("item_id").alias("movie_id"), of_event))
        .groupBy("user_id", "movie_id")
        .agg(F.max("version").alias("version"))
        .select("user_id", "movie_id", "version.rating", "version.from_topic")
    )


def rating_line_quarantine(parsed: DataFrame) -> DataFrame:
    """Rejected rating lines with their file, line number and raw text."""
    return parsed.where(~F.col("valid")).select(
        "line_id", "file", "line_no", F.col("value").alias("raw"), "reason"
    )


# ---------------------------------------------------------------- vector file


def parse_vector_lines(lines: DataFrame, dims: int = 16) -> DataFrame:
    """Read each line as ``dims`` numbers separated by single spaces.

    Trailing spaces are removed, then the line is split on each U+0020, so a
    leading space, a double space or a tab makes the line invalid. Every
    token must be a finite decimal number; ``5.`` and ``.5`` are. Adds ``features`` (array<double>,
    null when rejected) and ``valid``.
    """
    tokens = F.split(F.rtrim(F.col("value")), " ", -1)
    numbers = F.transform(tokens, lambda t: F.when(t.rlike(LOOSE_DECIMAL_PATTERN), t.try_cast("double")))
    staged = with_computed(lines, "_n", F.when(F.size(tokens) == F.lit(dims), numbers))
    ok = F.forall(F.col("_n"), lambda x: x.isNotNull() & finite(x))
    return (
        staged.withColumn("valid", F.coalesce(ok, F.lit(False)))
        .withColumn("features", F.when(F.col("valid"), F.col("_n")))
        .drop("_n")
    )


def valid_vectors(parsed: DataFrame) -> DataFrame:
    """``line_id, features`` of the valid vector lines, repeats kept."""
    return parsed.where("valid").select("line_id", "features")


def vector_line_quarantine(parsed: DataFrame) -> DataFrame:
    """Rejected vector lines with their raw text."""
    return parsed.where(~F.col("valid")).select("line_id", F.col("value").alias("raw"))


# ------------------------------------------------------------- JSON messages


def with_computed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add column ``name`` computed once per row.

    The value comes out of a one-row ``inline`` generator. Filters on later
    columns cannot be pushed beneath a generator, so the optimizer cannot
    copy an expensive expression (such as a JSON parse) into every
    predicate and projection that uses it.
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))


# The compact view message: integers without leading zeros and at most 18
# digits, which always fit in 64 bits, in this field order with no spaces.
_COMPACT_INT = "-?(0|[1-9][0-9]{0,17})"
COMPACT_VIEW_PATTERN = f'^\\{{"timestamp":{_COMPACT_INT},"item":{_COMPACT_INT},"user":{_COMPACT_INT}\\}}\\z'


def _json_object(value: Column) -> Column:
    """A VARIANT of the message when it is exactly one JSON object.

    ``try_parse_json`` rejects broken JSON, single quotes, NaN and repeated
    field names, but tolerates text after the value. The message is therefore
    parsed as the first item of an array whose second item must be ``"end"``.
    """
    trimmed = trim_json_space(value)
    shaped = trimmed.startswith("{") & trimmed.endswith("}")
    pair = F.try_parse_json(F.concat(F.lit("["), trimmed, F.lit(',"end"]')))
    alone = F.try_variant_get(pair, "$[1]", "string") == "end"
    return F.when(shaped & alone, F.variant_get(pair, "$[0]", "variant"))


def decode_views(messages: DataFrame) -> DataFrame:
    """Decode ``itemViews`` messages ``{"timestamp", "item", "user"}``.

    Valid when the value is one JSON object whose three fields are JSON
    numbers; each is truncated toward zero and must fit in 64 bits. Other
    fields are ignored. Adds ``ts_raw``, ``item_id``, ``user_id`` (null when
    rejected) and ``valid``; all message columns are kept.
    """
    value = F.col("value")
    # Most messages are in the exact compact form; their numbers are read
    # with one pattern match, and only the others are parsed as JSON.
    compact = value.rlike(COMPACT_VIEW_PATTERN)
    numbers = F.regexp_extract_all(value, F.lit("-?[0-9]+"), 0)
    v = F.col("_v")

    def field(i: int, name: str) -> F.Column:
        return F.when(F.col("_compact"), F.get(numbers, i).cast("bigint")).otherwise(json_field_integer(v, name))

    ts, item, user = field(0, "timestamp"), field(1, "item"), field(2, "user")
    valid = F.coalesce(ts.isNotNull() & item.isNotNull() & user.isNotNull(), F.lit(False))
    staged = with_computed(messages, "_compact", F.coalesce(compact, F.lit(False)))
    return (
        with_computed(staged, "_v", F.when(~F.col("_compact"), _json_object(value)))
        .withColumn("valid", valid)
        .withColumn("ts_raw", F.when(F.col("valid"), ts))
        .withColumn("item_id", F.when(F.col("valid"), item))
        .withColumn("user_id", F.when(F.col("valid"), user))
        .drop("_v", "_compact")
    )


def decode_rating_events(messages: DataFrame) -> DataFrame:
    """Decode ``ratings`` messages ``{"timestamp", "user", "item", "rating"}``.

    ``user``, ``item`` and ``rating`` must be JSON numbers (ids truncated
    toward zero within 64 bits, the rating finite and not range-checked);
    ``timestamp`` may be any non-null JSON value and is kept as text: a
    string's content, otherwise its JSON text. Adds ``ts_raw``, ``user_id``,
    ``item_id``, ``rating`` (null when rejected) and ``valid``.
    """
    v = F.col("_v")
    ts = json_field_text(v, "timestamp")
    # All but strings keep their text as written; the VARIANT form would render them anew.
    written = json_field_as_written(F.col("value"), "timestamp")
    ts = F.when(ts.isNotNull() & (written != "") & ~written.startswith('"'), written).otherwise(ts)
    user = json_field_integer(v, "user")
    item = json_field_integer(v, "item")
    rating = F.when(json_field_is_number(v, "rating"), F.try_variant_get(v, "$.rating", "double"))
    valid = F.coalesce(
        ts.isNotNull() & user.isNotNull() & item.isNotNull() & rating.isNotNull() & finite(rating),
        F.lit(False),
    )
    return (
        with_computed(messages, "_v", _json_object(F.col("value")))
        .withColumn("valid", valid)
        .withColumn("ts_raw", F.when(F.col("valid"), ts))
        .withColumn("user_id", F.when(F.col("valid"), user))
        .withColumn("item_id", F.when(F.col("valid"), item))
        .withColumn("rating", F.when(F.col("valid"), rating))
        .drop("_v")
    )


def message_quarantine(decoded: DataFrame, reason: str = "undecodable") -> DataFrame:
    """Rejected messages with their raw value and a reason."""
    return decoded.where(~F.col("valid")).select(
        "topic", "partition", "offset", "arrival", "key", F.col("value").alias("raw"),
        F.lit(reason).alias("reason"),
    )
