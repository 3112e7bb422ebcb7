"""Column helpers shared by the operators.

Names produced by joins (``alias^column``) and by flattening (``a.b``) are legal
in Spark but need backtick quoting; every operator goes through ``col`` so such
names never reach the SQL parser unquoted.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Decimal type for numbers in text: 20 digits before the point, 18 after it.
EXACT = "decimal(38,18)"
#: A decimal number as people write it, with an optional exponent; no type suffix, no NaN.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def quote(name: str) -> str:
    """Backtick-quote a column name so dots, carets and spaces are literal."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str | Column) -> Column:
    """A Column for ``name`` taken literally, or the Column itself."""
    if isinstance(name, Column):
        return name
    return F.col(quote(name))


def require_columns(df: DataFrame, names: Iterable[str], what: str = "column") -> None:
    """Raise ValueError naming every requested column that ``df`` lacks."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"unknown {what}(s) {missing}; available: {df.columns}")


def as_text(c: str | Column) -> Column:
    """The value as a string; text rules work on strings."""
    return col(c).cast("string")


def as_double(c: str | Column) -> Column:
    """Lenient number: text with surrounding whitespace parses, anything else (NaN, '36.5d') is NULL."""
    v = as_text(c)
    return F.when(v.rlike(NUMBER), v.try_cast("double"))


def as_decimal(c: str | Column, precision: int = 38, scale: int = 18) -> Column:
    """Lenient exact number: a sign and a decimal point are allowed, junk is NULL."""
    return as_text(c).try_cast(f"decimal({precision},{scale})")


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since the epoch, independent of the session time zone."""
    return F.unix_micros(col(ts).cast("timestamp"))


def utc_date(ts: str | Column, offset_hours: int = 0) -> Column:
    """Calendar date of an instant at UTC plus a fixed offset, whatever the session zone."""
    micros = epoch_micros(ts) + F.lit(offset_hours * MICROS_PER_HOUR)
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_wall_clock(ts: str | Column) -> Column:
    """The instant as a TIMESTAMP_NTZ holding its UTC wall-clock time.

    Formatting a TIMESTAMP_NTZ ignores the session time zone, so patterns render UTC
    fields exactly.
    """
    micros = epoch_micros(ts)
    days = F.floor(micros / F.lit(MICROS_PER_DAY))
    rest = micros - days * F.lit(MICROS_PER_DAY)
    seconds = (rest / F.lit(1_000_000)).cast("decimal(18,6)")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(days.cast("int"), F.lit(0), F.lit(0), seconds)


def format_utc(ts: str | Column, pattern: str) -> Column:
    """Render an instant with a datetime pattern in UTC."""
    return F.date_format(utc_wall_clock(ts), pattern)


def is_blank(c: str | Column) -> Column:
    """NULL, empty, or only Java whitespace (which includes U+3000)."""
    return col(c).isNull() | as_text(c).rlike(r"^\p{javaWhitespace}*$")


def let(value: Column, body) -> Column:
    """Evaluate ``body(x)`` with ``x`` bound to ``value`` once.

    An expression used several times is otherwise copied into the plan at each use;
    nesting such rules multiplies the copies. Binding through a one-element array
    keeps the expression tree linear in the number of rules.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
