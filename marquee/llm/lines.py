"""Line dedup: equal and nearly equal lines, the earliest kept.

Nearly equal lines are found with a deletion-neighbourhood join: each line
emits a hashed key for every way to drop one word, lines with a common key
are joined, and the edit distance is verified. All steps are DataFrame
operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.columns import keeps_columns
from marquee.session import job_folder

LINES_PER_TEXT = 1 << 31
# What a key of the neighbourhood stands for.
REPLACED, WHOLE, DELETED = 0, 1, 2
# Lines of fewer words are looked up without first asking whether another line has one half of theirs: most do.
SHORT = 10
# Thai, Lao, Burmese, Khmer, Japanese and Chinese characters: no spaces stand between words.
UNSPACED = r"([\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3041}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}])"


def _words(line: str) -> Column:
    """What single spaces separate; in scripts without spaces, every character."""
    is_ascii = F.octet_length(line) == F.length(line)
    return F.split(F.when(is_ascii, F.col(line)).otherwise(F.regexp_replace(line, UNSPACED, " $1")), " ")


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line that isn't blank: line, and place, which orders all lines by document and number."""
    doc_id = F.coalesce("doc_id", F.lit(-(1 << 63)))
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).select(
        "line",
        (doc_id.cast("decimal(20,0)") * F.lit(LINES_PER_TEXT) + F.col("line_no")).cast("decimal(30,0)").alias("place"),
    ).where(F.col("line").rlike(r"(?U)\S"))


def _half_keys(words: Column, n: Column) -> list[Column]:
    """Keys of which two lines within one word's edit share at least one.

    One edit leaves the first or the last half of the longer line whole, so
    each line hashes both halves for its own length and for one word more.
    """
    keys = []
    for length in (n, n + 1):
        half = F.floor(length / 2).cast("int")
        keys += [
            F.xxhash64(F.lit("first"), length, F.slice(words, F.lit(1), half)),
            F.xxhash64(F.lit("last"), length, F.slice(words, n - half + 1, half)),
        ]
    return keys


def _neighbourhood(lines: DataFrame, min_chars: int) -> DataFrame:
    """The keys (place, kind, key) of each line (place, line): itself, and without each of its words.

    Keys that stand for fewer than ``min_chars`` characters, spaces not counted, are left out.

    A line's key is the exclusive or of its words' hashes, each made with the
    word's number. Dropping a word moves the later words up by one, so running
    totals with both numberings give every key in one pass over the words.
    """
    n_chars = F.length(F.replace("line", F.lit(" "))).alias("n_chars")
    # Counted before the words become rows: beside the generator, every word would count its whole line again.
    counted = lines.repartition("place").select("place", n_chars, _words("line").alias("words"))
    words = counted.select("place", "n_chars", F.posexplode("words").alias("i", "word"))
    n_left = (F.col("n_chars") - F.length("word")).alias("n_left")
    hashed = words.select("place", "i", "n_chars", n_left, F.xxhash64("i", "word").alias("own"), F.xxhash64(F.col("i") - 1, "word").alias("moved"))
    line = Window.partitionBy("place").orderBy("i")
    so_far = line.rowsBetween(Window.unboundedPreceding, 0)
    totals = hashed.select(
        "place", "i", "own", "n_chars", "n_left",
        F.bit_xor("own").over(so_far).alias("up_to"),
        F.bit_xor("moved").over(so_far).alias("moved_up_to"),
        F.bit_xor("moved").over(Window.partitionBy("place")).alias("moved_all"),
    )
    rest = F.col("up_to").bitwiseXOR(F.col("own")).bitwiseXOR(F.col("moved_all")).bitwiseXOR(F.col("moved_up_to"))

    def key(kind: int, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.alias("key"))

    is_last = F.lead("i").over(line).isNull()
    return totals.withColumn("is_last", is_last).select(
        "place",
        F.inline(F.array_compact(F.array(
            F.when(F.col("n_left") >= min_chars, key(DELETED, rest)),
            F.when(F.col("n_left") >= min_chars, key(REPLACED, F.xxhash64("i", rest))),
            F.when(F.col("is_last") & (F.col("n_chars") >= min_chars), key(WHOLE, F.col("up_to"))),
        ))),
    )


def within_one_word(a: Column, b: Column) -> Column:
    """Whether two arrays of words are at most one insertion, deletion or replacement apart."""
    common = F.least(F.size(a), F.size(b))
    same = F.zip_with(F.slice(a, F.lit(1), common), F.slice(b, F.lit(1), common), lambda x, y: x == y)
    first = F.array_position(same, False).cast("int")  # 0: none differs
    at = F.when(first > 0, first).otherwise(common + 1)

    def rest(words: Column, longest: Column) -> Column:
        return F.slice(words, at + F.when(longest, 1).otherwise(0), F.size(words))

    return (F.abs(F.size(a) - F.size(b)) <= 1) & (
        rest(a, F.size(a) >= F.size(b)) == rest(b, F.size(b) >= F.size(a))
    )


def repeated_lines(docs: DataFrame, min_chars_near: int = 12) -> DataFrame:
    """Lines that an earlier line, by doc_id and line number, already has.

    A line goes if an earlier one equals it, however short it is, or if an
    earlier one is a single word's insertion, deletion or replacement away and
    the words that both have hold ``min_chars_near`` characters or more. Blank
    lines always stay. Words are what single spaces separate; in scripts
    written without spaces every character is one.

    Returns doc_id, line_no (from 0), edits (0 or 1), earlier_doc_id and
    earlier_line_no, the earliest such line, and line_key, a hash of the
    line. Rows that repeat a doc_id don't count as earlier than each other.
    """
    spark, folder = docs.sparkSession, job_folder(docs.sparkSession, "lines")
    line = [F.xxhash64("line").alias("hash_a"), F.xxhash64(F.lit(1), "line").alias("hash_b")]
    lines = _lines(docs)
    n = F.size("words")
    halves = [F.when(n >= SHORT, k).alias(f"half_{i}") for i, k in enumerate(_half_keys(F.col("words"), n))]
    is_short = ((n < SHORT) & (F.length("line") >= min_chars_near)).alias("is_short")
    (
        lines.withColumn("words", _words("line"))
        .select("place", *line, is_short, *halves)
        .groupBy("hash_a", "hash_b")
        .agg(F.min("place").alias("first"), *(F.first(c).alias(c) for c in ("is_short", *(f"half_{i}" for i in range(len(halves))))))
        .write.parquet(f"{folder}/distinct")
    )
    distinct = spark.read.parquet(f"{folder}/distinct")

    # Only lines that share a half with another line can have a near copy.
    half = distinct.select("first", F.explode(F.array(*(f"half_{i}" for i in range(len(halves))))).alias("half")).where("half IS NOT NULL")
    shared = half.groupBy("half").count().where("count > 1").select("half")
    near = half.join(shared, "half").select("first").distinct().unionAll(distinct.where("is_short").select("first")).toDF("place")
    lines.select("place", "line").join(near, "place").write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")

    keys = _neighbourhood(near, min_chars_near)
    earliest = keys.groupBy("key").agg(
        F.min("place").alias("low"),
        F.min(F.when(F.col("kind") == WHOLE, F.col("place"))).alias("low_whole"),
        F.min(F.when(F.col("kind") == DELETED, F.col("place"))).alias("low_deleted"),
        F.count("*").alias("n"),
    ).where("n > 1").drop("n")
    # A whole line is one edit from lines that lost a word, and they from it; lines that lost
    # the word at the same place are one replacement from each other.
    match = F.when(F.col("kind") == WHOLE, F.col("low_deleted")).when(F.col("kind") == DELETED, F.col("low_whole")).otherwise(F.col("low"))
    pairs = keys.join(earliest, "key").where(match < F.col("place")).groupBy("place").agg(F.min(match).alias("earlier"))
    verified = (
        pairs.join(near, "place")
        .join(near.select(F.col("place").alias("earlier"), F.col("line").alias("earlier_line")), "earlier")
        .where(within_one_word(_words("line"), _words("earlier_line")))
        .select("place", "earlier", F.lit(1).alias("edits"), F.xxhash64("line").alias("line_key"))
    )
    equal = (
        lines.select("place", *line)
        .join(distinct.select("hash_a", "hash_b", "first"), ["hash_a", "hash_b"])
        .where("place > first")
        .select("place", F.col("first").alias("earlier"), F.lit(0).alias("edits"), F.col("hash_a").alias("line_key"))
    )
    found = equal.unionAll(verified)

    def parts(place: str, prefix: str = "") -> list[Column]:
        line_no = F.pmod(F.col(place), F.lit(LINES_PER_TEXT))
        return [
            ((F.col(place) - line_no) / LINES_PER_TEXT).cast("long").alias(f"{prefix}doc_id"),
            line_no.cast("int").alias(f"{prefix}line_no"),
        ]

    return found.select(*parts("place"), "edits", *parts("earlier", "earlier_"), "line_key")


@keeps_columns("removed", "parts")
def without_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Take the lines (doc_id, line_no, line_key) out of the texts; adds ``n_removed``, the lines taken out.

    Where rows repeat a doc_id, the key tells whose line is meant.
    """
    removed = lines.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("line_no", "line_key"))).alias("removed"))
    columns = [c for c in docs.columns if c != "n_removed"]
    own = F.filter("removed", lambda line: F.xxhash64(F.get("parts", line["line_no"])) == line["line_key"])
    cut = (
        docs.select(*columns)
        .join(removed, "doc_id", "left")
        .withColumn("parts", F.when(F.col("removed").isNotNull(), F.split("text", "\n")))
        .withColumn("removed", F.transform(own, lambda line: line["line_no"]))
    )
    cuts = F.concat(F.array(F.lit(-1)), "removed", F.array(F.size("parts")))
    runs = F.transform(
        F.sequence(F.lit(1), F.size(cuts) - 1),
        lambda i: F.slice("parts", F.get(cuts, i - 1) + 2, F.get(cuts, i) - F.get(cuts, i - 1) - 1),
    )
    # Rows of a generator: a later filter on the text would otherwise repeat the work above for each of its lines.
    left = F.struct(
        F.when(F.size("removed") > 0, F.array_join(F.flatten(runs), "\n")).otherwise(F.col("text")).alias("text"),
        F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
    )
    return cut.select(*(c for c in columns if c != "text"), F.inline(F.array(left))).select(*columns, "n_removed")
