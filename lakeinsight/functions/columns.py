"""Scalar Column helpers: dates, money, text measures, previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A date prefix: YYYY-MM-DD, then the end of the string, a 'T' or a space.
ISO_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]|\z)"

# Unicode White_Space characters, written out so the same class works in every
# regular-expression dialect: tab to carriage return, space, next line, no-break
# space, ogham space, en quad to hair space, line and paragraph separators,
# narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE_CLASS = (
    "\\x{0009}-\\x{000D}\\x{0020}\\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)
WORD_RUN = f"[^{WHITESPACE_CLASS}]+"
LINE_BREAK = "\\r\\n|\\n|\\r"


def event_date(ts: Column) -> Column:
    """Date of an ISO-8601 event-time string, or null when it is not a real date.

    The first ten characters must read YYYY-MM-DD and the string must end there or
    go on with 'T' or a space; impossible dates (Feb 30) give null.
    """
    return F.when(ts.rlike(ISO_DATE_PREFIX), F.try_to_date(F.substring(ts, 1, 10), "yyyy-MM-dd"))


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode white space (Spark's trim only removes spaces)."""
    return F.regexp_replace(text, f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$", "")


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_RUN)).cast("bigint")


def line_count(text: Column) -> Column:
    """Lines ended by CRLF, LF or CR; a final break adds no line, empty text has none."""
    breaks = F.regexp_count(text, F.lit(LINE_BREAK))
    ends_with_break = text.rlike("(\\r\\n|\\n|\\r)\\z")
    return F.when(text.isNull(), None).otherwise(
        (breaks + F.when((F.length(text) > 0) & ~ends_with_break, 1).otherwise(0)).cast("bigint"))


def preview(text: Column, n: int) -> Column:
    """First n code points and an ellipsis, always appended; null stays null."""
    return F.concat(F.substring(text, 1, n), F.lit("..."))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Null when the denominator is 0 or null."""
    return F.try_divide(numerator, F.when(denominator != 0, denominator))


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Hint a broadcast only after checking the table's size; larger tables join by shuffle.

    Meant for small dimension tables (templates, label lists); the count is an
    action over that small table only.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
