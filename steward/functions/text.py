"""Text cleaning rules as column expressions.

Unless noted, a rule reads its input as text, returns text, and leaves NULL as NULL.
Positions and lengths count Unicode code points.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from steward.columns import as_decimal, as_text, col

FRONT, BACK, EVERYWHERE = "front", "back", "everywhere"


def _literal_regex(text: str) -> str:
    """A Java regex matching ``text`` literally."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def split_part(c, separator_regex: str, index: int) -> Column:
    """Part ``index`` (0-based) of the value split on a regex; NULL past the last part.

    Empty parts are kept, trailing ones included, so 'a,' has parts 'a' and ''.
    """
    return F.get(F.split(as_text(c), separator_regex), F.lit(index))


def merge_columns(parts: Sequence[tuple[str | Column, str | None]]) -> Column:
    """Concatenate columns, each followed by its own connector, the last one too.

    Any NULL column makes the result NULL. A NULL or whitespace-only connector adds
    nothing.
    """
    if len(parts) < 2:
        raise ValueError("merge needs at least two columns")
    pieces = []
    for c, connector in parts:
        pieces.append(as_text(c))
        if connector is not None and connector.strip() != "":
            pieces.append(F.lit(connector))
    return F.concat(*pieces)


def pad(c, fill: str, length: int, side: str = FRONT) -> Column:
    """Pad or cut to exactly ``length`` characters.

    Front padding repeats ``fill`` before the value and keeps the rightmost
    characters ('123', 'ab', 6 gives 'bab123'); back padding keeps the leftmost.
    """
    if fill is None or fill.strip() == "":
        raise ValueError("pad needs a non-blank fill text")
    if length < 0:
        raise ValueError("length must be non-negative")
    v = as_text(c)
    filler = F.lit(fill * length)
    if side == FRONT:
        return F.right(F.concat(filler, v), F.lit(length))
    if side == BACK:
        return F.left(F.concat(v, filler), F.lit(length))
    raise ValueError(f"side must be {FRONT!r} or {BACK!r}")


def replace_text(c, source: str, target: str | None, where: str = EVERYWHERE) -> Column:
    """Replace a literal prefix, suffix or every occurrence. A NULL target means ''."""
    if not source:
        raise ValueError("replace needs a non-empty source text")
    v = as_text(c)
    t = F.lit(target or "")
    n = len(source)
    if where == FRONT:
        return F.when(v.startswith(source), F.concat(t, F.substring(v, n + 1, 2_147_483_647))).otherwise(v)
    if where == BACK:
        head = F.left(v, F.char_length(v) - F.lit(n))
        return F.when(v.endswith(source), F.concat(head, t)).otherwise(v)
    if where == EVERYWHERE:
        return F.replace(v, F.lit(source), t)
    raise ValueError(f"where must be {FRONT!r}, {BACK!r} or {EVERYWHERE!r}")


def delete_text(c, source: str, where: str = EVERYWHERE) -> Column:
    """Remove a literal prefix, suffix or every occurrence."""
    return replace_text(c, source, "", where)


def add_affix(c, text: str, side: str = FRONT) -> Column:
    """Add a prefix or suffix."""
    v = as_text(c)
    if side == FRONT:
        return F.concat(F.lit(text), v)
    if side == BACK:
        return F.concat(v, F.lit(text))
    raise ValueError(f"side must be {FRONT!r} or {BACK!r}")


def insert_at_marker(c, text: str, marker: str, side: str = BACK) -> Column:
    """Insert ``text`` before (front) or after (back) every literal ``marker``."""
    if not marker:
        raise ValueError("marker must be non-empty")
    v = as_text(c)
    joined = text + marker if side == FRONT else marker + text
    if side not in (FRONT, BACK):
        raise ValueError(f"side must be {FRONT!r} or {BACK!r}")
    return F.replace(v, F.lit(marker), F.lit(joined))


def delete_at_marker(c, marker: str, length: int, side: str = BACK) -> Column:
    """Delete up to ``length`` characters before or after every marker; markers stay.

    Deletion stops at the neighbouring marker or the end of the value: the value is
    split on the marker and each inner part is trimmed on the marker's side.
    """
    if not marker:
        raise ValueError("marker must be non-empty")
    if length < 0:
        raise ValueError("length must be non-negative")
    parts = F.split(as_text(c), _literal_regex(marker))
    n = F.lit(length)
    if side == BACK:
        cut = F.transform(parts, lambda p, i: F.when(i == 0, p).otherwise(F.substring(p, length + 1, 2_147_483_647)))
    elif side == FRONT:
        last = F.size(parts) - 1
        cut = F.transform(parts, lambda p, i: F.when(i == last, p).otherwise(
            F.left(p, F.greatest(F.char_length(p) - n, F.lit(0)))))
    else:
        raise ValueError(f"side must be {FRONT!r} or {BACK!r}")
    return F.array_join(cut, marker)


def delete_chars(c, length: int, side: str = BACK) -> Column:
    """Drop ``length`` characters from one end; a value left empty becomes NULL."""
    v = as_text(c)
    keep = F.char_length(v) - F.lit(length)
    if side == BACK:
        kept = F.left(v, keep)
    elif side == FRONT:
        kept = F.right(v, keep)
    else:
        raise ValueError(f"side must be {FRONT!r} or {BACK!r}")
    return F.when(keep > 0, kept)


TRIM_ENDS, ALL_WHITESPACE = "ends", "all"


def strip_whitespace(c, mode: str = TRIM_ENDS) -> Column:
    """Remove whitespace.

    ``ends``: every leading and trailing character from U+0000 to U+0020.
    ``all``: every Java whitespace character anywhere, including tab, newline and
    U+3000 (but not the no-break spaces).
    """
    v = as_text(c)
    if mode == TRIM_ENDS:
        return F.regexp_replace(v, r"^[\x00-\x20]+|[\x00-\x20]+$", "")
    if mode == ALL_WHITESPACE:
        return F.regexp_replace(v, r"\p{javaWhitespace}+", "")
    raise ValueError(f"mode must be {TRIM_ENDS!r} or {ALL_WHITESPACE!r}")


LEFT, RIGHT = "left", "right"


def slice_text(c, start: int, end: int | None = None, origin: str = LEFT) -> Column:
    """Characters ``[start, end)`` counted from the left or the right, in normal order.

    ``end`` past the value is clamped; a start past the end gives ''. Blank values
    pass unchanged.
    """
    if start < 0 or (end is not None and end < start):
        raise ValueError("need 0 <= start <= end")
    v = as_text(c)
    width = F.lit(2_147_483_647 if end is None else end - start)
    if origin == LEFT:
        cut = F.substring(v, start + 1, 2_147_483_647) if end is None else F.substr(v, F.lit(start + 1), width)
    elif origin == RIGHT:
        cut = F.reverse(F.substr(F.reverse(v), F.lit(start + 1), width))
    else:
        raise ValueError(f"origin must be {LEFT!r} or {RIGHT!r}")
    return F.when(F.trim(v) == "", v).otherwise(cut)


ANYWAY, ISBLANK, ISNULL = "ANYWAY", "ISBLANK", "ISNULL"


def assign_from(c, source, mode: str = ISBLANK) -> Column:
    """Copy another column: always, when the value is blank, or when it is NULL."""
    v, s = col(c), col(source)
    if mode == ANYWAY:
        return s
    if mode == ISBLANK:
        return F.when(v.isNull() | as_text(v).rlike(r"^\p{javaWhitespace}*$"), s).otherwise(v)
    if mode == ISNULL:
        return F.coalesce(v, s)
    raise ValueError(f"mode must be one of {ANYWAY}, {ISBLANK}, {ISNULL}")


def value_to_null(c, value: str) -> Column:
    """An exact match of ``value`` becomes NULL."""
    if value is None or value == "":
        raise ValueError("value_to_null needs a non-empty value")
    return F.nullif(as_text(c), F.lit(value))


def fill_null(c, value) -> Column:
    """NULL becomes a constant."""
    return F.coalesce(col(c), F.lit(value))


def fill_empty(c, value, array_like: bool = False) -> Column:
    """NULL, '' (or an empty array or map) becomes a constant; whitespace is not empty."""
    v = col(c)
    empty = (F.size(v) == 0) if array_like else (as_text(v) == "")
    return F.when(v.isNull() | empty, F.lit(value)).otherwise(v)


def rescale(c, divisor, places: int) -> Column:
    """Divide an exact decimal and round half up to ``places``, as text with that many decimals.

    Values with a sign or a decimal point are accepted; text that is not a number is
    NULL. The value is rounded once; the quotient is exact to 10 places at least.
    """
    from decimal import Decimal

    d = Decimal(str(divisor))
    if d == 0:
        raise ValueError("divisor must not be zero")
    if not 0 <= places <= 6:
        raise ValueError("places must be between 0 and 6")
    quotient = as_decimal(c) / F.lit(d)
    return F.round(quotient, places).cast(f"decimal(38,{places})").cast("string")


def convert_radix(c, from_base: int, to_base: int) -> Column:
    """Re-write a number from one base to another (2 to 36), upper-case digits.

    The value is read as an unsigned integer up to the first invalid digit, as
    ``conv`` does; values past 64 bits give NULL.
    """
    for b in (from_base, to_base):
        if not 2 <= b <= 36:
            raise ValueError("bases must be between 2 and 36")
    v = F.trim(as_text(c))
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"[:from_base]
    prefix = F.regexp_extract(F.upper(v), f"^[{re.escape(digits)}]*", 0)
    limit = F.lit(_max_u64_in_base(from_base))
    fits = (F.char_length(F.ltrim(prefix, F.lit("0"))) < F.char_length(limit)) | (
        (F.char_length(F.ltrim(prefix, F.lit("0"))) == F.char_length(limit)) & (F.ltrim(prefix, F.lit("0")) <= limit))
    return F.when(fits, F.upper(F.conv(v, from_base, to_base)))


def _max_u64_in_base(base: int) -> str:
    n, digits, out = 2**64 - 1, "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""
    while n:
        n, r = divmod(n, base)
        out = digits[r] + out
    return out


def normalize_delimiter(c, separator_regex: str, limit: int = 0) -> Column:
    """Split on a regex and rejoin the parts with commas.

    ``limit`` > 0 splits at most that many parts; 0 splits fully and drops trailing
    empty parts; a negative limit keeps them.
    """
    v = as_text(c)
    if limit > 0:
        return F.array_join(F.split(v, separator_regex, limit), ",")
    parts = F.split(v, separator_regex, -1)
    if limit < 0:
        return F.array_join(parts, ",")
    nonempty_from_end = F.array_position(F.reverse(F.transform(parts, lambda p: p != "")), True)
    keep = F.when(nonempty_from_end == 0, F.lit(0)).otherwise(F.size(parts) - nonempty_from_end + 1)
    return F.array_join(F.slice(parts, F.lit(1), keep.cast("int")), ",")


def subtract(a, b, places: int) -> Column:
    """``a`` minus ``b`` as exact decimal text, rounded half up to ``places``; NULL if either is no number."""
    return F.round(as_decimal(a) - as_decimal(b), places).cast(f"decimal(38,{places})").cast("string")
