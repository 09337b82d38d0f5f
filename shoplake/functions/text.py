"""Text expressions: case- and accent-blind keys, stripping and display labels.

All of these are built-in Spark column expressions, so they stay inside whole-stage
code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Collation that compares text ignoring case and accents (ICU root, primary strength).
CI_AI = "UNICODE_CI_AI"

# Characters removed by a Unicode-aware strip: the Unicode White_Space set
# (U+0009..U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029,
# U+202F, U+205F, U+3000) plus the four separators U+001C..U+001F that Python's
# str.strip() also removes.
WHITESPACE = "".join(
    chr(c)
    for c in (
        *range(0x09, 0x0E), *range(0x1C, 0x20), 0x20, 0x85, 0xA0, 0x1680,
        *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
    )
)


# The collation skips control and format characters (such as a zero-width space).  Where they count, each
# is replaced by a private-use character, which the collation compares.
SKIPPED = "".join(
    chr(c) for c in range(0x10000) if unicodedata.category(chr(c)) in ("Cc", "Cf") and chr(c) not in "\t\n\v\f\r\x85"
)
COMPARED = "".join(chr(0xE000 + i) for i in range(len(SKIPPED)))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ci_ai(c: Column | str) -> Column:
    """The value under a case- and accent-insensitive collation, for =, group, sort."""
    return F.collate(_col(c), CI_AI)


def email_key(c: Column | str) -> Column:
    """Like ``ci_ai``, with every other character counting, invisible ones too."""
    return ci_ai(F.translate(_col(c), SKIPPED, COMPARED))


def ustrip(c: Column | str) -> Column:
    """Strip surrounding Unicode white space (plain ``trim`` only removes spaces)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def remove_whitespace(c: Column | str) -> Column:
    """Remove every white-space character, inside the value too."""
    return F.regexp_replace(_col(c), r"(?U)[\s\x1c-\x1f]+", "")


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def na_if_blank(c: Column | str) -> Column:
    """Display fallback: NULL and the empty string both show as 'N/A'."""
    return F.coalesce(F.nullif(_col(c), F.lit("")), F.lit("N/A"))


def mask_card(number: Column | str) -> Column:
    """Four asterisks and the last four characters of the stored card number."""
    return F.concat(F.lit("****"), F.right(_col(number), F.lit(4)))


def preview(c: Column | str, width: int = 20) -> Column:
    """First ``width`` characters and '...' for longer text, else the text or 'N/A'."""
    c = _col(c)
    return F.when(F.char_length(c) > width, F.concat(F.substring(c, 1, width), F.lit("..."))).otherwise(
        na_if_blank(c)
    )


def group_label(c: Column | str) -> Column:
    """Aggregate that labels a case/accent-blind group with its smallest spelling.

    ``min`` over a binary-collated string compares UTF-8 bytes, which is code point order.
    """
    return F.min(_col(c))


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def week_start(ts: Column | str) -> Column:
    """Monday of the week of a timestamp, as a date."""
    return F.date_trunc("week", _col(ts)).cast("date")


def local_timestamp(value) -> Column:
    """A time-zone-free timestamp literal (``timestamp_ntz``) from a naive datetime.

    Going through text keeps the wall-clock value whatever the session or Python time
    zone, unlike a datetime literal, which Spark reads as an instant.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def elapsed_micros(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``, both without a time zone.

    Subtracting them gives an exact interval, whereas ``timestamp_diff`` reads both in the session's
    zone and is off by an hour across a clock change.
    """
    gap = end - start

    def part(unit: str, micros: int) -> Column:
        return (F.extract(F.lit(unit), gap).cast("decimal(20,6)") * F.lit(micros)).cast("long")

    return part("DAY", 86_400_000_000) + part("HOUR", 3_600_000_000) + part("MINUTE", 60_000_000) + part("SECOND", 1_000_000)
