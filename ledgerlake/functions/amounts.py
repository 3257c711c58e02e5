"""Parse monetary amounts, which source systems write as text, usually with a decimal comma."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    floor,
    lit,
    regexp_replace,
    replace,
    translate,
    when,
)

MONEY_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"

AmountType = Literal["float", "decimal"]

# Accepted number syntax. Validating before the cast rejects forms that only the JVM would accept
# (hexadecimal, non-ASCII digits) and avoids the cost of an exception for every invalid value.
_NUMBER_PATTERN = r"^\s*+[+-]?(?:\d++[.,]?+\d*+|[.,]\d++)"
_EXPONENT_PATTERN = r"(?:[eE][+-]?\d++)"
_END_PATTERN = r"\s*+\z"

# An integer part with optional thousands separators, then a decimal separator (which must differ
# from the thousands separator) and one or two decimal places.
_GROUPED_AMOUNT_PATTERN = (
    r"^-?(?:\d+[.,]|\d{1,3}(?:\.\d{3}){1,5},|\d{1,3}(?:,\d{3}){1,5}\.)\d{1,2}\z"
)
_CURRENCY_AND_SPACES = "\N{EURO SIGN} \N{NO-BREAK SPACE}"
_MAX_INTEGER_DIGITS = 16


def _normalize_decimal_separator(text: Column) -> Column:
    return replace(text, lit(","), lit("."))


def parse_float(text: Column) -> Column:
    """Parse text to the nearest 32-bit float, or null if invalid.

    Every comma is treated as a decimal separator, so ``1.234,56`` yields null.
    """
    pattern = rf"(?:{_NUMBER_PATTERN}{_EXPONENT_PATTERN}?[fFdD]?|^\s*+[+-]?(?i:inf|infinity)){_END_PATTERN}"
    return when(
        text.rlike(pattern), _normalize_decimal_separator(text).try_cast("float")
    ).when(text.rlike(rf"^\s*+[+-]?(?i:nan){_END_PATTERN}"), lit("NaN").cast("float"))


def parse_decimal(text: Column) -> Column:
    """Parse text to a decimal rounded to cents (half away from zero); null if invalid or too large."""
    normalized = _normalize_decimal_separator(text)
    amount = normalized.try_cast(MONEY_TYPE)
    # Rescaling a value like 1e-999999999 would take minutes, so detect tiny values as doubles.
    is_near_zero = F.abs(normalized.try_cast("double")) < 0.001
    return when(text.rlike(_NUMBER_PATTERN + _END_PATTERN), amount).when(
        text.rlike(_NUMBER_PATTERN + _EXPONENT_PATTERN + _END_PATTERN),
        when(is_near_zero, 0).otherwise(amount),
    )


def parse_amount(text: Column, amount_type: AmountType) -> Column:
    if amount_type == "float":
        return parse_float(text)
    if amount_type == "decimal":
        return parse_decimal(text)
    raise ValueError(f"amount_type must be 'float' or 'decimal', not {amount_type!r}")


def parse_grouped(text: Column) -> Column:
    """Parse an amount with thousands separators or a euro sign; null if invalid or ambiguous."""
    stripped = translate(text, _CURRENCY_AND_SPACES, "")
    normalized = _normalize_decimal_separator(
        regexp_replace(stripped, r"[.,](?=\d{3})", "")
    )
    fits_precision = normalized.rlike(rf"^-?\d{{1,{_MAX_INTEGER_DIGITS}}}\.")
    return when(
        stripped.rlike(_GROUPED_AMOUNT_PATTERN) & fits_precision,
        normalized.try_cast(MONEY_TYPE),
    )


def amount_format_mask(text: Column) -> Column:
    """Return an amount's format mask: ``9`` per run of digits and ``a`` per run of letters."""
    mask = regexp_replace(regexp_replace(text, "[0-9]+", "9"), "[A-Za-z]+", "a")
    return coalesce(mask, lit("NULL"))


def as_stored_in_float(amount: Column) -> Column:
    """Round-trip a positive amount through a 32-bit float and round the result to cents."""
    # A float times 100 is exact in a double; a cast to decimal would shorten the digits first.
    stored_value = amount.cast("string").cast("float").cast("double")
    return (floor(stored_value * 100 + 0.5).cast("decimal(20,0)") * expr("0.01")).cast(
        TOTAL_TYPE
    )


def total(amount: Column) -> Column:
    """Aggregate amounts to an exact decimal sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(amount.cast(TOTAL_TYPE)), lit(0))
