"""Strict parsing of text fields and literal substring matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SIGNED_INTEGER = r"^[+-]?[0-9]+\z"
_DIGITS = r"^[0-9]+\z"
_PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def integer_text(col: Column, dtype: str = "bigint") -> Column:
    """Reads text holding an optionally signed ASCII integer; anything else,
    including surrounding spaces or a fraction, is NULL, as is overflow."""
    return F.when(col.rlike(_SIGNED_INTEGER), col.try_cast(dtype))


def positive_epoch(col: Column) -> Column:
    """An epoch second given as text, where 0 or less means "not set"."""
    value = integer_text(col)
    return F.when(value > 0, value)


def digits_text(col: Column, dtype: str = "int") -> Column:
    """Text trimmed of spaces and read as an integer when it is only ASCII
    digits (leading zeros allowed); otherwise NULL."""
    trimmed = F.trim(col)
    return F.when(trimmed.rlike(_DIGITS), trimmed.try_cast(dtype))


def decimal_text(col: Column) -> Column:
    """Text trimmed of spaces and read as a DOUBLE when it is a plain decimal
    number with a '.' separator; blanks and decimal commas give NULL."""
    trimmed = F.trim(col)
    return F.when(trimmed.rlike(_PLAIN_DECIMAL), trimmed.try_cast("double"))


def blank_to_null(col: Column) -> Column:
    """Empty text becomes NULL; every other value is kept exactly."""
    return F.when(col != F.lit(""), col)


def needle(text: str | None) -> str:
    """A search text as typed: surrounding white space removed."""
    return (text or "").strip()


def contains_text(col: Column, text: str | None) -> Column:
    """Case-insensitive literal substring test ('%' and '_' are plain
    characters). Empty text matches every row, NULL included."""
    typed = needle(text)
    if not typed:
        return F.lit(True)
    return F.coalesce(F.contains(F.lower(col), F.lower(F.lit(typed))), F.lit(False))
