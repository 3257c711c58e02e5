"""Strict parsers for raw text, and helpers that format run timestamps for the lake."""

from __future__ import annotations

import string
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, substring_index, translate, trim, when

HOUR_STAMP_PATTERN = r"\d{4}_\d\d_\d\d_\d\d"


def column(name: str) -> Column:
    """Reference a column by its exact name, which may contain dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def normalize_code(text: Column) -> Column:
    """Trim a code and uppercase its ASCII letters."""
    return translate(trim(text), string.ascii_lowercase, string.ascii_uppercase)


def parse_day(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format; null if invalid."""
    return when(text.rlike(r"^(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_id(text: Column) -> Column:
    """Parse a 64-bit id. Extracts write nullable ids as ``12.0``, so a ``.0`` suffix is allowed."""
    integer_part = substring_index(text, ".", 1)
    return when(text.rlike(r"^[+-]?\d++(?:\.0)?\z"), integer_part.try_cast("bigint"))


def to_naive_utc(dt: datetime) -> datetime:
    """Convert to naive UTC, the lake's time convention. Naive input is assumed to be UTC."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def now() -> datetime:
    return to_naive_utc(datetime.now(timezone.utc))


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal independent of the system and session time zones."""
    return lit(to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def day_stamp(dt: datetime) -> str:
    return f"{to_naive_utc(dt):%Y-%m-%d}"


def hour_stamp(dt: datetime) -> str:
    """Format a timestamp as a history folder name. Lexicographic order is chronological."""
    return f"{to_naive_utc(dt):%Y_%m_%d_%H}"
