"""Named text formats for format checks, each tested on the whole value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from steward.columns import as_text
from steward.functions.datetime import LAYOUTS, is_time_text

#: Formats that are one run of characters.
PATTERNS = {
    "mobile": r"1[3-9]\d{9}",
    "postcode": r"\d{6}",
    "chinese": r"[\x{4E00}-\x{9FA5}\x{F900}-\x{FA2D}]+",
    "word": r"\w+",
    "decimal": r"-?(0|[1-9][0-9]*)(\.[0-9]+)?",
    "integer": r"0|[1-9][0-9]*",
}
#: File names by their extension.
EXTENSIONS = {
    "image": ["jpg", "png", "bmp", "jpeg"],
    "text": ["txt"],
    "word_file": ["doc", "docx"],
    "excel_file": ["xls", "xlsx"],
}
CASE_FOLDED = {"excel_file"}


def _whole(v: Column, pattern: str) -> Column:
    return v.rlike(rf"\A(?:{pattern})\z")


def _is_email(v: Column) -> Column:
    """A name and a host round one ``@``, in small letters; the host ends in a short suffix after a dot."""
    sides = F.split(v, "@")
    name, host = F.get(sides, 0), F.get(sides, 1)
    suffix = F.substring_index(host, ".", -1)
    return ((F.size(sides) == 2) & _whole(name, "[a-z0-9_.-]+") & _whole(host, "[a-z0-9.-]+")
            & (F.char_length(host) > F.char_length(suffix) + 1) & _whole(suffix, "[a-z]{2,6}"))


def _is_landline(v: Column) -> Column:
    """Seven or eight digits from 2 up, after an optional area code from 0 and before an optional extension."""
    parts = F.split(v, "-")
    area = _whole(F.get(parts, 0), r"0\d{2,3}")
    rest = F.when(area, F.slice(parts, 2, 3)).otherwise(parts)
    number, extension = F.get(rest, 0), F.get(rest, 1)
    return ((F.size(rest) <= 2) & _whole(number, r"\d{7,8}") & (number >= "2")
            & (extension.isNull() | _whole(extension, r"\d{1,4}")))


def matches_format(c, name: str) -> Column:
    """True when the whole value has the named format; ``blank`` is true for NULL or blank text.

    NULL is false for every other format.
    """
    v = as_text(c)
    if name == "blank":
        return v.isNull() | (F.trim(v) == "")
    if name in LAYOUTS:
        return is_time_text(v, name)
    if name in CASE_FOLDED:
        v = F.lower(v)
    if name in EXTENSIONS:
        found = v.contains(".") & F.substring_index(v, ".", -1).isin(EXTENSIONS[name])
    elif name in ("email", "landline"):
        found = _is_email(v) if name == "email" else _is_landline(v)
    elif name in PATTERNS:
        found = _whole(v, PATTERNS[name])
    else:
        raise ValueError(f"unknown format {name!r}; known: blank, email, landline, {', '.join([*PATTERNS, *EXTENSIONS, *LAYOUTS])}")
    return F.coalesce(found, F.lit(False))
