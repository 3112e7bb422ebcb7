"""The cleaning step: an ordered list of rules, each seeing the result of the one before.

Rules become one projection: Catalyst collapses the chain of column rewrites, so a
step with many rules still reads each row once in generated code.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame

from steward.columns import col, require_columns
from steward.functions import datetime as dtf
from steward.functions import idcard, numerals, text


@dataclass(frozen=True)
class CleanRule:
    """One cleaning rule: a kind, the columns it rewrites and its parameters."""

    kind: str
    columns: Sequence[str]
    params: Mapping[str, object] = field(default_factory=dict)


def _one_column(kind: str):
    def apply(df: DataFrame, rule: CleanRule) -> DataFrame:
        return _rewrite(df, rule.columns, lambda c: RULES[kind](c, **rule.params))
    return apply


# Rewrites of one column, keyed by rule kind.
RULES = {
    "pad": text.pad,
    "replace": text.replace_text,
    "affix": text.add_affix,
    "insert_at_marker": text.insert_at_marker,
    "delete_at_marker": text.delete_at_marker,
    "delete_chars": text.delete_chars,
    "delete_text": text.delete_text,
    "strip_whitespace": text.strip_whitespace,
    "value_to_null": text.value_to_null,
    "fill_null": text.fill_null,
    "fill_empty": text.fill_empty,
    "rescale": text.rescale,
    "reformat_datetime": dtf.reformat_datetime,
    "reformat_date": dtf.reformat_date,
    "reformat_time": dtf.reformat_time,
    "upgrade_national_id": idcard.upgrade_national_id,
    "numerals_to_chinese": numerals.numerals_to_chinese,
    "numerals_from_chinese": numerals.numerals_from_chinese,
    "normalize_delimiter": text.normalize_delimiter,
}


def _rewrite(df: DataFrame, columns: Sequence[str], fn) -> DataFrame:
    require_columns(df, columns)
    targets = set(columns)
    return df.select(*[fn(col(c)).alias(c) if c in targets else col(c) for c in df.columns])


def _split(df: DataFrame, rule: CleanRule) -> DataFrame:
    (source,) = rule.columns
    require_columns(df, [source])
    sep, outs = rule.params["separator"], rule.params["into"]
    return df.select("*", *[text.split_part(col(source), sep, i).alias(o) for i, o in enumerate(outs)])


def _merge(df: DataFrame, rule: CleanRule) -> DataFrame:
    (target,) = rule.columns
    parts = rule.params["parts"]
    require_columns(df, [c for c, _ in parts])
    value = text.merge_columns([(col(c), conn) for c, conn in parts])
    if target in df.columns:
        return df.select(*[value.alias(c) if c == target else col(c) for c in df.columns])
    return df.select("*", value.alias(target))


def _slice(df: DataFrame, rule: CleanRule) -> DataFrame:
    (source,) = rule.columns
    require_columns(df, [source])
    p = dict(rule.params)
    target = p.pop("into")
    value = text.slice_text(col(source), **p)
    if target in df.columns:
        return df.select(*[value.alias(c) if c == target else col(c) for c in df.columns])
    return df.select("*", value.alias(target))


def _assign(df: DataFrame, rule: CleanRule) -> DataFrame:
    p = rule.params
    require_columns(df, [p["source"]])
    return _rewrite(df, rule.columns, lambda c: text.assign_from(c, col(p["source"]), p.get("mode", text.ISBLANK)))


def _radix(df: DataFrame, rule: CleanRule) -> DataFrame:
    """Base conversion; the source column is dropped even when the result has a new name."""
    (source,) = rule.columns
    require_columns(df, [source])
    p = rule.params
    target = p.get("into") or source
    value = text.convert_radix(col(source), p["from_base"], p["to_base"]).alias(target)
    kept = [col(c) for c in df.columns if c not in (source, target)]
    return df.select(*kept, value)


STEPS = {kind: _one_column(kind) for kind in RULES}
STEPS.update({"split": _split, "merge": _merge, "slice": _slice, "assign": _assign, "radix": _radix})


def clean(df: DataFrame, rules: Sequence[CleanRule], on_invalid: str = "raise") -> DataFrame:
    """Apply cleaning rules in order.

    An unknown rule kind or a rule naming an absent column raises; with
    ``on_invalid="skip"`` such a rule is skipped instead.
    """
    for rule in rules:
        step = STEPS.get(rule.kind)
        try:
            if step is None:
                raise ValueError(f"unknown cleaning rule {rule.kind!r}; known: {sorted(STEPS)}")
            df = step(df, rule)
        except (ValueError, KeyError, TypeError):
            if on_invalid != "skip":
                raise
    return df


def apply_columns(df: DataFrame, rewrites: Mapping[str, Column]) -> DataFrame:
    """Replace columns by expressions in place, keeping column order."""
    require_columns(df, list(rewrites))
    return df.select(*[rewrites[c].alias(c) if c in rewrites else col(c) for c in df.columns])
