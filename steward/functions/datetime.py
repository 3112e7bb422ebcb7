"""Date and time text: layout checks, parsing with a pattern, re-formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from steward.columns import as_text, format_utc

_DAY = r"(\d\d|[1-9]\d\d\d)[-./]?\d\d[-./]?\d\d"
_CLOCK = r"\d\d[: ]?\d\d[: ]?\d\d"
#: How the digits are laid out, each separator optional; a year has two or four digits.
LAYOUTS = {"date": _DAY, "time": _CLOCK, "datetime": f"{_DAY} ?{_CLOCK}"}
_DAY_LIMITS = [(1, 31), (1, 12)]
_CLOCK_LIMITS = [(0, 59), (0, 59), (0, 24)]
#: Least and greatest value of each two-digit part, from the last part backwards.
LIMITS = {"date": _DAY_LIMITS, "time": _CLOCK_LIMITS, "datetime": _CLOCK_LIMITS + _DAY_LIMITS}


def is_time_text(c, kind: str) -> Column:
    """True when the whole value is a ``date``, ``time`` or ``datetime``; NULL is false.

    The parts are read as numbers: month 1-12, day 1-31, hour 0-24, minute and second 0-59.
    """
    v = as_text(c)
    digits = F.regexp_replace(v, r"\D", "")
    fits = v.rlike(rf"\A{LAYOUTS[kind]}\z")
    for i, (least, most) in enumerate(LIMITS[kind], 1):
        fits = fits & F.substring(digits, -2 * i, 2).try_cast("int").between(least, most)
    return F.coalesce(fits, F.lit(False))


def _reformat(c, kind: str, source_pattern: str, target_pattern: str) -> Column:
    v = as_text(c)
    parsed = F.try_to_timestamp(v, F.lit(source_pattern))
    return F.when(is_time_text(v, kind), F.date_format(parsed, target_pattern))


def reformat_datetime(c, source_pattern: str, target_pattern: str) -> Column:
    """Re-format date-time text; a failed layout check or parse gives NULL."""
    return _reformat(c, "datetime", source_pattern, target_pattern)


def reformat_date(c, source_pattern: str, target_pattern: str) -> Column:
    """Re-format date text; a value with a time part, a failed layout check or parse gives NULL."""
    return _reformat(c, "date", source_pattern, target_pattern)


def reformat_time(c, source_pattern: str, target_pattern: str) -> Column:
    """Re-format time-of-day text (seconds required); failures give NULL."""
    return _reformat(c, "time", source_pattern, target_pattern)


def parse_utc(c, pattern: str) -> Column:
    """The instant of date-time text that matches ``pattern`` as a whole, read as UTC; anything else gives NULL.

    Impossible dates and times are NULL too, and so is text with spaces around it.
    """
    return F.when(is_time_text(c, "datetime"), F.try_to_timestamp(F.concat(as_text(c), F.lit("Z")), F.lit(f"{pattern}X")))


def format_instant(c, target_pattern: str) -> Column:
    """Render a timestamp column as text in UTC, fractions of a second dropped by the pattern."""
    return format_utc(c, target_pattern)
