"""Helpers for decoding, normalizing and parsing text fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    decode,
    lit,
    lower,
    regexp_replace,
    try_validate_utf8,
    when,
)

from sunledger.functions import ColumnOrName, to_column
from sunledger.functions.numbers import is_finite

# All Unicode whitespace characters; the ideographic space has the highest code point.
WHITESPACE = "".join(
    filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
)

_DECIMAL_PATTERN = r"^[+-]?(\d++(\.\d*+)?|\.\d++)([eE][+-]?\d++)?\z"


def decode_text(raw_bytes: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, falling back to Latin-1."""
    utf8_text = try_validate_utf8(to_column(raw_bytes).cast("string"))
    return coalesce(utf8_text, decode(raw_bytes, "ISO-8859-1"))


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    text = to_column(text)
    # Fast path: trimming a large character set is slow, and most fields are only visible ASCII.
    return when(text.rlike(r"^[!-~]*+\z"), text).otherwise(btrim(text, lit(WHITESPACE)))


def normalize_name(text: ColumnOrName) -> Column:
    """Lowercase and strip a name, collapsing each run of whitespace to a single space."""
    return regexp_replace(lower(strip(text)), f"[{WHITESPACE}]+", " ")


def parse_finite_number(text: ColumnOrName) -> Column:
    """Parse text as a finite double, returning null for anything else.

    A plain cast would also accept ``NaN``, ``inf``, ``1.5d`` and hexadecimal notation.
    """
    number = to_column(text).try_cast("double")
    return when(to_column(text).rlike(_DECIMAL_PATTERN) & is_finite(number), number)
