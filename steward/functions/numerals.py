"""Arabic numbers to Chinese numerals and back, as column expressions.

Modes: 1 positional with everyday characters (一百二十三), 2 positional with financial
characters (壹佰贰拾叁), 3 digit by digit with everyday characters (一二三), 4 digit by
digit with financial characters (壹贰叁).

Positional text is built per four-digit group with higher-order functions, so one
expression of fixed size handles any length up to 24 digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from steward.columns import as_text, let

ARABIC_DIGITS = "0123456789"
# Digit characters 0-9, everyday and financial.
EVERYDAY_DIGITS = "零一二三四五六七八九"
FINANCIAL_DIGITS = "零壹贰叁肆伍陆柒捌玖"
# Units inside a four-digit group (thousands, hundreds, tens), everyday and financial.
EVERYDAY_UNITS = ("千", "百", "十")
FINANCIAL_UNITS = ("仟", "佰", "拾")
# Group units for 10^0, 10^4, 10^8, 10^12, 10^16 and 10^20.
GROUP_UNITS = ("", "万", "亿", "兆", "京", "垓")
MINUS = "负"
POINT = "点"
ZERO = "零"
MAX_DIGITS = 4 * len(GROUP_UNITS)


def _style(mode: int) -> tuple[str, tuple[str, str, str]]:
    if mode in (1, 3):
        return EVERYDAY_DIGITS, EVERYDAY_UNITS
    if mode in (2, 4):
        return FINANCIAL_DIGITS, FINANCIAL_UNITS
    raise ValueError(f"numeral mode must be 1, 2, 3 or 4, not {mode!r}")


def _group_text(group: Column, digits: str, units: tuple[str, str, str]) -> Column:
    """Positional text of one four-digit group, without its group unit.

    A run of zeros becomes one 零 and trailing zeros give nothing.
    """
    pieces = []
    for j, unit in enumerate((*units, "")):
        d = F.substr(group, F.lit(j + 1), F.lit(1))
        spelled = F.concat(F.translate(d, ARABIC_DIGITS, digits), F.lit(unit))
        pieces.append(F.when(d == "0", F.lit(ZERO)).otherwise(spelled))
    collapsed = F.regexp_replace(F.concat(*pieces), f"{ZERO}+", ZERO)
    return F.regexp_replace(collapsed, f"{ZERO}$", "")


def _positional(int_digits: Column, digits: str, units: tuple[str, str, str]) -> Column:
    n = F.char_length(int_digits)
    groups = F.ceil(n / F.lit(4)).cast("int")
    padded = F.lpad(int_digits, groups * 4, "0")
    group_units = F.array(*[F.lit(u) for u in GROUP_UNITS])

    def one(g):
        def finish(text):
            text = F.when(g == 0, F.regexp_replace(text, f"^{ZERO}", "")).otherwise(text)
            return let(text, lambda t: F.when(t == "", F.lit("")).otherwise(
                F.concat(t, F.element_at(group_units, groups - g))))
        return let(_group_text(F.substr(padded, g * 4 + 1, F.lit(4)), digits, units), finish)

    spelled = F.array_join(F.transform(F.sequence(F.lit(0), groups - 1), one), "")
    return F.when(int_digits == "0", F.lit(ZERO)).otherwise(spelled)


def numerals_to_chinese(c, mode: int) -> Column:
    """Rewrite a number as Chinese numerals. Text that is not a number passes unchanged.

    Leading zeros are dropped, a minus sign becomes 负 and a fraction is read digit by
    digit after 点. Ten is 一十. Integer parts over 24 digits pass unchanged.
    """
    digits, units = _style(mode)

    def spell(v):
        t = F.trim(v)
        is_number = t.rlike(r"^-?[0-9]+(\.[0-9]+)?$")
        frac = F.regexp_extract(t, r"\.([0-9]+)$", 1)
        sign = F.when(t.startswith("-"), F.lit(MINUS)).otherwise(F.lit(""))
        tail = F.when(frac == "", F.lit("")).otherwise(
            F.concat(F.lit(POINT), F.translate(frac, ARABIC_DIGITS, digits)))

        def with_digits(int_digits):
            if mode in (1, 2):
                whole = _positional(int_digits, digits, units)
            else:
                whole = F.translate(int_digits, ARABIC_DIGITS, digits)
            spelled = F.concat(sign, whole, tail)
            return F.when(is_number & (F.char_length(int_digits) <= MAX_DIGITS), spelled).otherwise(v)

        return let(F.regexp_replace(F.regexp_extract(t, r"^-?([0-9]+)", 1), "^0+(?=.)", ""), with_digits)

    return let(as_text(c), spell)


def _section_value(section: Column, digits: str, units: tuple[str, str, str]) -> Column:
    """Value of a section below 10^4 written positionally ('' is 0)."""
    nonzero = digits[1:]
    total = F.lit(0).cast("bigint")
    for unit, weight in zip(units, (1000, 100, 10)):
        m = F.regexp_extract(section, f"([{nonzero}]?){unit}", 1)
        present = section.contains(unit)
        d = F.when(m == "", F.lit(1)).otherwise(F.translate(m, digits, ARABIC_DIGITS).cast("bigint"))
        total = total + F.when(present, d * F.lit(weight)).otherwise(F.lit(0))
    ones = F.regexp_extract(section, f"([{nonzero}])$", 1)
    return total + F.when(ones == "", F.lit(0)).otherwise(F.translate(ones, digits, ARABIC_DIGITS).cast("bigint"))


def numerals_from_chinese(c, mode: int) -> Column:
    """Read Chinese numerals back into decimal text; the inverse of ``numerals_to_chinese``.

    Positional values must be below 10^12 (groups 亿 and 万). Only text written the way
    ``numerals_to_chinese`` writes it is read (ten is 一十, so a bare 十 is not a
    numeral); anything else gives NULL.
    """
    digits, units = _style(mode)

    def parse(v):
        negative = v.startswith(MINUS)
        body = F.regexp_replace(v, f"^{MINUS}", "")
        int_text = F.regexp_extract(body, f"^([^{POINT}]*)", 1)
        frac_text = F.regexp_extract(body, f"{POINT}(.*)$", 1)
        frac = F.translate(frac_text, digits, ARABIC_DIGITS)
        sign = F.when(negative, F.lit("-")).otherwise(F.lit(""))
        frac_part = F.when(frac_text == "", F.lit("")).otherwise(F.concat(F.lit("."), frac))

        def check(arabic, canonical, in_range):
            round_trip = numerals_to_chinese(arabic, mode) == canonical
            well_formed = arabic.rlike(r"^-?[0-9]+(\.[0-9]+)?$") & in_range & (int_text != "")
            return F.when(well_formed & round_trip, arabic)

        if mode in (1, 2):
            def positional(normal):
                groups = r"^(?:(.*)亿)?(?:(.*)万)?(.*)$"
                value = (_section_value(F.regexp_extract(normal, groups, 1), digits, units) * F.lit(100_000_000)
                         + _section_value(F.regexp_extract(normal, groups, 2), digits, units) * F.lit(10_000)
                         + _section_value(F.regexp_extract(normal, groups, 3), digits, units))
                canonical = F.concat(F.when(negative, F.lit(MINUS)).otherwise(F.lit("")), normal,
                                     F.when(frac_text == "", F.lit("")).otherwise(F.concat(F.lit(POINT), frac_text)))
                return let(value.cast("string"), lambda int_digits: let(
                    F.concat(sign, int_digits, frac_part),
                    lambda arabic: check(arabic, canonical, F.char_length(int_digits) <= 12)))

            return let(int_text, positional)
        int_digits = F.regexp_replace(F.translate(int_text, digits, ARABIC_DIGITS), "^0+(?=.)", "")
        return let(F.concat(sign, int_digits, frac_part), lambda arabic: check(arabic, v, F.lit(True)))

    return let(F.trim(as_text(c)), parse)
