"""Parsing of raw extract text: posting months and amounts.

Extracts deliver dates mostly day first (``01-03-2024``), but also with one
digit parts, with slashes, in ISO order and with a midnight time suffix. Each
row is parsed on its own; an impossible calendar date (``31-02-2023``) is
invalid rather than rolled over.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerspark.schema import MONEY

# Day first with '-' or '/' used consistently, e.g. 1-3-2024, 01/03/2024.
DAY_FIRST = r"^([0-9]{1,2})([-/])([0-9]{1,2})\2([0-9]{4})( 00:00:00)?\z"
# ISO order, e.g. 2024-03-01 or 2024-3-1, optionally with 00:00:00.
YEAR_FIRST = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( 00:00:00)?\z"
# Optional minus, digits, and optionally a point with one or two digits.
AMOUNT = r"^-?[0-9]+(\.[0-9]{1,2})?\z"


def parse_date(text: Column | str) -> Column:
    """The calendar date in ``text``, or NULL when it is not a real date."""
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    date = F.substring_index(t, " ", 1)
    # each form is matched once; the parts are then cut out without a pattern
    parts = F.replace(date, F.lit("/"), F.lit("-"))
    day, year = F.substring_index(parts, "-", 1), F.substring_index(parts, "-", -1)
    month = F.substring_index(F.substring_index(parts, "-", 2), "-", -1)
    iso = F.when(t.rlike(DAY_FIRST), F.concat(year, F.lit("-"), month, F.lit("-"), day)).when(t.rlike(YEAR_FIRST), date)
    return iso.try_cast("date")


def parse_period(text: Column | str, extra_formats: Iterable[str] = ()) -> Column:
    """First day of the posting month in ``text``; NULL when unparseable.

    ``extra_formats`` are further Spark datetime patterns tried in order
    after the built-in day-first and ISO forms.
    """
    col = F.col(text) if isinstance(text, str) else text
    candidates = [parse_date(col)]
    candidates += [F.try_to_date(F.trim(col), fmt) for fmt in extra_formats]
    date = candidates[0] if len(candidates) == 1 else F.coalesce(*candidates)
    return F.trunc(date, "month")


def _amount_text(text: Column | str) -> Column:
    col = F.col(text) if isinstance(text, str) else text
    return F.replace(F.trim(col), F.lit(","), F.lit(""))


def valid_amount(text: Column | str) -> Column:
    """True when ``text`` is NULL or a well-formed amount that fits the money type."""
    col = F.col(text) if isinstance(text, str) else text
    cleaned = _amount_text(col)
    fits = cleaned.try_cast(MONEY).isNotNull()
    return col.isNull() | (cleaned.rlike(AMOUNT) & fits)


def parse_amount(text: Column | str) -> Column:
    """The amount in ``text`` as decimal(18,2): grouping commas and padding removed."""
    cleaned = _amount_text(text)
    return F.when(cleaned.rlike(AMOUNT), cleaned.try_cast(MONEY))


def is_blank(*cols: str) -> Column:
    """True when every named column is NULL (a trailing empty extract line)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNull()
    return cond


def month_bucket(c: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def month_label(c: Column | str, iso: bool = False) -> Column:
    """A month as ``yyyy-MM`` text, or as an ISO date when ``iso`` is set."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_format(col, "yyyy-MM-dd" if iso else "yyyy-MM")
