"""Text expressions: line endings, tokenising and the CSV header."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The header line of a ratings CSV export.
RATINGS_HEADER = "userId,movieId,rating,timestamp"


def strip_line_end(col: Column) -> Column:
    """Remove one trailing carriage return, which belongs to a CRLF line end.

    ``\\z`` anchors at the very end; ``$`` would also match before a final
    line terminator and could remove more than one character.
    """
    return F.regexp_replace(col, "\r\\z", "")


def space_tokens(col: Column) -> Column:
    """Split on each single space, dropping trailing empty tokens only.

    This is the JVM ``String.split(" ")`` rule: ``"a  b"`` gives a, "", b;
    ``" a"`` gives "", a; ``"a b  "`` gives a, b; ``""`` gives one empty token
    and a line of spaces only gives none. Tabs stay inside tokens. Spark's
    ``split`` keeps trailing empties, so trailing spaces are trimmed first
    (``rtrim`` removes only U+0020).
    """
    trimmed = F.rtrim(col)
    return (
        F.when(col.isNull(), F.lit(None))
        .when(col == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def word_split(col: Column) -> Column:
    """Words as runs of ASCII letters, digits and underscore, empties removed.

    Every other character, accented letters included, separates words, like
    the JVM's ``\\W+`` split.
    """
    return F.filter(F.split(col, "[^A-Za-z0-9_]+", -1), lambda w: w != "")


def trim_json_space(col: Column) -> Column:
    """Strip JSON white space (space, tab, CR, LF) from both ends."""
    return F.btrim(col, F.lit(" \t\r\n"))
