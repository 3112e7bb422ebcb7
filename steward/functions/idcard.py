"""Chinese national ID numbers: upgrading the old 15-digit form and checking the 18-character shape."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from steward.columns import as_text, is_blank

# Weights of the 17 body digits, and the check character indexed by the weighted sum mod 11.
CHECK_WEIGHTS = (7, 9, 10, 5, 8, 4, 2, 1, 6, 3, 7, 9, 10, 5, 8, 4, 2)
CHECK_CHARACTERS = "10X98765432"

# 18-character shape: region (six digits, not starting with 0), year 1800-3999, month,
# day 01-31 in any month, sequence, then a check digit or X.
ID18_SHAPE = r"^[1-9]\d{5}(18|19|[23]\d)\d{2}(0[1-9]|1[0-2])(0[1-9]|[12]\d|3[01])\d{3}[0-9Xx]$"


def check_character(body17: Column) -> Column:
    """The check character of a 17-digit body."""
    total = None
    for i, w in enumerate(CHECK_WEIGHTS):
        term = F.substring(body17, i + 1, 1).cast("int") * F.lit(w)
        total = term if total is None else total + term
    chars = F.array(*[F.lit(ch) for ch in CHECK_CHARACTERS])
    return F.element_at(chars, (total % F.lit(11)) + F.lit(1))


def upgrade_national_id(c) -> Column:
    """Standardise to 18 characters.

    A 15-digit value gets its century after the sixth digit ('20' for year '00', else
    '19') and a computed check character; an impossible birth date gives NULL. Values of
    18 characters and blank values pass unchanged; anything else is NULL.
    """
    v = as_text(c)
    century = F.when(F.substring(v, 7, 2) == "00", F.lit("20")).otherwise(F.lit("19"))
    body = F.concat(F.left(v, F.lit(6)), century, F.substring(v, 7, 9))
    birth_ok = F.to_date(F.try_to_timestamp(F.substring(body, 7, 8), F.lit("yyyyMMdd"))).isNotNull()
    upgraded = F.when(birth_ok, F.concat(body, check_character(body)))
    return (F.when(is_blank(v) | (F.char_length(v) == 18), v)
            .when(v.rlike(r"^\d{15}$"), upgraded))


def has_id18_shape(c) -> Column:
    """True when the value has the 18-character shape (the check digit is not verified); NULL is false."""
    return F.coalesce(as_text(c).rlike(ID18_SHAPE), F.lit(False))
