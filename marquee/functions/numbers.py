"""Strict number parsing and formatting.

Untrusted text is validated with anchored patterns before casting, because
Spark's casts trim white space and accept forms a strict reader must reject.
JSON fields are read from a VARIANT value (``try_parse_json``), which keeps
the JSON type of each field and stores numbers exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign and ASCII digits.
INTEGER_PATTERN = "^-?[0-9]+\\z"
# Optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = "^[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?\\z"
# The same, but digits on one side of the point are enough.
LOOSE_DECIMAL_PATTERN = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"

# JSON text, cut without reading it into a value: a string, and what brackets hold down to 16 levels.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_FLAT = _WITHIN = rf'[^"\[\]{{}}]++|{_STRING}'
for _ in range(16):
    _WITHIN = rf'{_FLAT}|[\[{{](?:{_WITHIN})*+[\]}}]'
_VALUE = rf'(?:{_STRING}|[^",\[\]{{}}\s]++|[\[{{](?:{_WITHIN})*+[\]}}])'

_NUMBER_SCHEMAS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def strict_bigint(col: Column) -> Column:
    """Parse ``-?[0-9]+`` within the signed 64-bit range, else null."""
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast("bigint"))


def finite(col: Column) -> Column:
    """True when a double is neither NaN nor infinite."""
    return ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def strict_double(col: Column) -> Column:
    """Parse a finite decimal number (see ``DECIMAL_PATTERN``), else null."""
    d = col.try_cast("double")
    return F.when(col.rlike(DECIMAL_PATTERN) & finite(d), d)


def json_field_is_number(v: Column, field: str) -> Column:
    """True when the JSON field exists and holds a number (not a string,
    boolean, null, object or array)."""
    kind = F.schema_of_variant(F.variant_get(v, f"$.{field}", "variant"))
    return kind.isin(*_NUMBER_SCHEMAS) | kind.startswith("DECIMAL")


def json_field_integer(v: Column, field: str) -> Column:
    """A JSON number truncated toward zero, or null outside the 64-bit range.

    The fraction is cut from the number's text, since a cast to fewer digits
    would round it. Numbers in exponent form go through ``decimal(38,18)``,
    which holds every 64-bit integer exactly.
    """
    text = F.try_variant_get(v, f"$.{field}", "string")
    whole = F.regexp_extract(text, "^(-?[0-9]+)(\\.[0-9]+)?\\z", 1)
    dec = F.try_variant_get(v, f"$.{field}", "decimal(38,18)")
    integer = F.when(whole != "", whole.try_cast("bigint")).otherwise(dec.try_cast("bigint"))
    return F.when(json_field_is_number(v, field), integer)


def json_field_as_written(value: Column, field: str) -> Column:
    """The text of a top-level field of a valid JSON object, just as it stands there; '' where it isn't found."""
    member = rf'{_STRING}\s*:\s*{_VALUE}\s*,\s*'
    return F.regexp_extract(value, rf'^\s*\{{\s*(?:{member})*?"{field}"\s*:\s*({_VALUE})', 1)


def json_field_text(v: Column, field: str) -> Column:
    """A JSON field as text: a string's content, else the value's JSON text."""
    sub = F.variant_get(v, f"$.{field}", "variant")
    kind = F.schema_of_variant(sub)
    return (
        F.when(kind == "STRING", F.variant_get(v, f"$.{field}", "string"))
        .when(kind.isNull() | (kind == "VOID"), F.lit(None).cast("string"))
        .otherwise(F.to_json(sub))
    )


def decimal_text(col: Column) -> Column:
    """A double as the shortest decimal that reads back to it, with at least
    one fractional digit: 4 gives ``4.0``, 7.25 gives ``7.25``.

    Spark renders doubles the JVM way, which switches to exponent form
    outside [1e-3, 1e7); there the point is moved through the digits.
    """
    plain = col.cast("string")
    form = "^(-?)([0-9])\\.([0-9]+)E(-?[0-9]+)\\z"
    sign, first, fraction = (F.regexp_extract(plain, form, i) for i in (1, 2, 3))
    exponent = F.regexp_extract(plain, form, 4).try_cast("int")
    digits = F.concat(first, F.when(fraction == "0", "").otherwise(fraction))
    padded = F.rpad(digits, F.greatest(exponent + 1, F.length(digits)), "0")
    after = F.substr(padded, exponent + 2)
    large = F.concat(F.substr(padded, F.lit(1), exponent + 1), F.lit("."), F.when(after == "", "0").otherwise(after))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    return F.when(plain.contains("E"), F.concat(sign, F.when(exponent > 0, large).otherwise(small))).otherwise(plain)
