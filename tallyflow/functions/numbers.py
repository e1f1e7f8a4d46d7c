"""Strict and tolerant number parsing for text fields of the feeds.

The feeds carry numbers as text. Ledger amounts and dates must match an exact pattern
(no spaces, no ``+``), while adjustment amounts are read leniently as decimals whose
fraction is dropped. Both stay JVM-side: a regular expression plus ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign and at least one digit, nothing else; ``\z`` also refuses a trailing
# newline, which ``$`` would let through.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# Optional sign, digits with an optional fraction (or a bare fraction), no exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

_INT_TYPES = {32: "int", 64: "bigint"}


def strict_int(col: Column, bits: int = 64) -> Column:
    """``col`` as a ``bits``-wide integer when it is exactly ``-?[0-9]+`` and in range, else NULL."""
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast(_INT_TYPES[bits]))


def is_strict_int(col: Column, bits: int = 64) -> Column:
    """True when :func:`strict_int` accepts ``col``; NULL input gives False."""
    return F.coalesce(strict_int(col, bits).isNotNull(), F.lit(False))


def truncated_int(col: Column) -> Column:
    """Lenient amount: trim spaces, read a signed decimal and drop the fraction toward zero.

    ``'12.50'`` gives 12, ``'+5'`` gives 5, ``' -3.9 '`` gives -3. NULL, empty or other
    text (exponents, letters, two signs) gives NULL, as does a value beyond 64 bits.
    """
    text = F.trim(col)
    sign = F.regexp_extract(text, r"^([+-]?)", 1)
    digits = F.regexp_extract(text, r"^[+-]?([0-9]*)", 1)
    whole = F.concat(F.when(sign == "-", F.lit("-")).otherwise(F.lit("")),
                     F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(text.rlike(DECIMAL_PATTERN), whole.try_cast("bigint"))


def decimal_amount(col: Column, precision: int = 38, scale: int = 2) -> Column:
    """Trimmed decimal text as ``decimal(precision, scale)``; other text gives NULL."""
    text = F.trim(col)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(f"decimal({precision},{scale})"))
