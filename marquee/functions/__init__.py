"""Column expressions shared by the operators.

Everything here builds ``pyspark.sql.Column`` objects from built-in functions,
so the work stays inside Spark's generated code on the executors.
"""

from marquee.functions.text import (
    RATINGS_HEADER,
    strip_line_end,
    space_tokens,
    trim_json_space,
    word_split,
)
from marquee.functions.numbers import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    decimal_text,
    finite,
    json_field_integer,
    json_field_is_number,
    json_field_text,
    strict_bigint,
    strict_double,
)
from marquee.functions.time import truncate_seconds

__all__ = [
    "RATINGS_HEADER",
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "decimal_text",
    "finite",
    "json_field_integer",
    "json_field_is_number",
    "json_field_text",
    "space_tokens",
    "strict_bigint",
    "strict_double",
    "strip_line_end",
    "trim_json_space",
    "truncate_seconds",
    "word_split",
]
