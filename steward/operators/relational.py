"""Relational steps of a governance job: projection, filtering, mapping, joins, grouping, union."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from steward.columns import as_decimal, as_text, col, epoch_micros, format_utc, require_columns, utc_date


# ---------------------------------------------------------------- projection


def keep_columns(df: DataFrame, reserved: Sequence[str]) -> DataFrame:
    """Vertical split: keep the reserved columns that exist, in rule order.

    If none of them exists, every column passes through.
    """
    kept = [c for c in reserved if c in df.columns]
    return df.select(*[col(c) for c in kept]) if kept else df


# ---------------------------------------------------------------- filtering


@dataclass(frozen=True)
class FilterRule:
    """One comparison of a row filter. ``is_or`` joins it to the rules before it with OR."""

    column: str
    operator: str
    value: object
    is_or: bool = False


OPERATORS = ("eq", "ne", "lt", "lte", "gt", "gte", "like", "in")


def _typed_literal(value, dtype):
    if isinstance(dtype, NumericType):
        return F.lit(Decimal(str(value)))
    return F.lit(str(value))


def _predicate(df: DataFrame, rule: FilterRule) -> Column:
    if rule.operator not in OPERATORS:
        raise ValueError(f"unknown operator {rule.operator!r}; use one of {OPERATORS}")
    require_columns(df, [rule.column])
    c = col(rule.column)
    dtype = df.schema[rule.column].dataType
    if rule.operator == "like":
        return as_text(c).like(str(rule.value))
    if rule.operator == "in":
        values = rule.value if isinstance(rule.value, (list, tuple)) else [rule.value]
        return c.isin([_typed_literal(v, dtype) for v in values])
    v = _typed_literal(rule.value, dtype)
    return {"eq": c == v, "ne": c != v, "lt": c < v, "lte": c <= v, "gt": c > v, "gte": c >= v}[rule.operator]


def filter_rows(df: DataFrame, rules: Sequence[FilterRule]) -> DataFrame:
    """Keep rows passing the rules folded strictly left to right, with no precedence.

    ``a OR b AND c`` is ``(a OR b) AND c``. Numeric columns compare as numbers, text
    columns as text; a comparison on NULL counts as false. Rules with a blank value
    are dropped.

    The comparisons are combined with AND and OR only, so SQL's NULL logic keeps a row
    exactly when treating each NULL comparison as false would; the plain predicates
    are kept, which lets Parquet scans apply them.
    """
    active = [r for r in rules if r.value is not None and str(r.value).strip() != ""]
    if not active:
        return df
    cond = _predicate(df, active[0])
    for rule in active[1:]:
        p = _predicate(df, rule)
        cond = (cond | p) if rule.is_or else (cond & p)
    return df.where(cond)


# ---------------------------------------------------------------- computed columns


def compute_columns(df: DataFrame, expressions: Sequence[tuple[str, str]]) -> DataFrame:
    """Evaluate SQL expressions; the output holds only the computed columns."""
    if not expressions:
        raise ValueError("no expressions")
    return df.select(*[F.expr(sql).alias(name) for name, sql in expressions])


def time_delta_seconds(terms: Sequence[tuple[str, int]]) -> Column:
    """Signed sum of whole epoch seconds: ``[('end_time', 1), ('start_time', -1)]`` is end - start."""
    total = None
    for name, sign in terms:
        if sign not in (1, -1):
            raise ValueError("signs must be 1 or -1")
        secs = F.floor(epoch_micros(name) / F.lit(1_000_000))
        term = secs if sign == 1 else -secs
        total = term if total is None else total + term
    return total.cast("bigint")


def compute_time_delta(df: DataFrame, deltas: Sequence[tuple[str, Sequence[tuple[str, int]]]],
                       keep: Sequence[str] = ()) -> DataFrame:
    """Time-difference step: each output column is a signed sum of epoch seconds; NULL if any term is NULL."""
    return df.select(*[col(k) for k in keep], *[time_delta_seconds(t).alias(n) for n, t in deltas])


# ---------------------------------------------------------------- value mapping


def map_values(df: DataFrame, column: str, pairs: Sequence[tuple[str, str]], other=None,
               new_column: str | None = None) -> DataFrame:
    """Map exact values; the first equal pair wins; unmatched and NULL become ``other``.

    Writes in place or to ``new_column`` (appended). Pairs with a blank side are dropped.
    """
    require_columns(df, [column])
    v = as_text(column)
    result = F.lit(other).cast("string")
    for before, after in reversed([(b, a) for b, a in pairs if str(b).strip() and str(a).strip()]):
        result = F.when(v == F.lit(str(before)), F.lit(str(after))).otherwise(result)
    return _write(df, column, new_column, result)


def _write(df: DataFrame, column: str, new_column: str | None, value: Column) -> DataFrame:
    target = new_column or column
    if target in df.columns:
        return df.select(*[value.alias(c) if c == target else col(c) for c in df.columns])
    return df.select("*", value.alias(target))


def bin_ranges(df: DataFrame, column: str, ranges: Sequence[tuple[float, float, str]], other=None,
               new_column: str | None = None) -> DataFrame:
    """Range binning: ranges are ``[lo, hi)`` except the last, which is ``[lo, hi]``.

    The value is read as a decimal number; the first range holding it wins; NULL,
    non-numbers and values in no range give ``other``.
    """
    require_columns(df, [column])
    if not ranges:
        raise ValueError("no ranges")
    x = as_decimal(column)
    result = F.lit(other).cast("string")
    last = len(ranges) - 1
    for i in range(last, -1, -1):
        lo, hi, label = ranges[i]
        lo_d, hi_d = F.lit(Decimal(str(lo))), F.lit(Decimal(str(hi)))
        inside = (x >= lo_d) & ((x <= hi_d) if i == last else (x < hi_d))
        result = F.when(F.coalesce(inside, F.lit(False)), F.lit(label)).otherwise(result)
    return _write(df, column, new_column, result)


def map_value_sets(df: DataFrame, column: str, sets: Sequence[tuple[str, str]], other=None,
                   new_column: str | None = None, separator: str = ";") -> DataFrame:
    """Set mapping: the first set (``'a;b;c'``) holding the value's text wins; else ``other``."""
    require_columns(df, [column])
    v = as_text(column)
    result = F.lit(other).cast("string")
    for members, label in reversed(list(sets)):
        values = [m for m in str(members).split(separator)]
        result = F.when(F.coalesce(v.isin(values), F.lit(False)), F.lit(label)).otherwise(result)
    return _write(df, column, new_column, result)


# ---------------------------------------------------------------- nesting


def flatten_structs(df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Append nested fields as columns named by their dotted path; originals stay."""
    return df.select("*", *[F.col(p).alias(p) for p in paths])


def explode_arrays(df: DataFrame, arrays: Sequence[str], paths: Sequence[str] = (),
                   positions: Mapping[str, str] | None = None) -> DataFrame:
    """Replace each array column by one element per row, then flatten ``paths``.

    NULL or empty arrays drop the row; several arrays multiply. ``positions`` names a column for the place
    of each element in its array, from 1, by array.
    """
    require_columns(df, arrays)
    for a in arrays:
        if a in (positions or {}):
            df = df.select("*", F.posexplode(col(a)).alias("__place", "__element"))
            df = df.withColumn(a, F.col("__element")).withColumn(positions[a], F.col("__place") + 1).drop("__place", "__element")
        else:
            df = df.withColumn(a, F.explode(col(a)))
    return flatten_structs(df, paths) if paths else df


# ---------------------------------------------------------------- SQL step


def run_sql(spark: SparkSession, sql: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run Spark SQL over named results of earlier steps, registered as temporary views."""
    for name, frame in tables.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql)


# ---------------------------------------------------------------- joins

JOIN_SEPARATOR = "^"


def qualified(alias: str, column: str) -> str:
    """The name a column gets after a star join: ``alias^column``."""
    return f"{alias}{JOIN_SEPARATOR}{column}"


def with_alias(df: DataFrame, alias: str) -> DataFrame:
    """Rename every column to ``alias^column``."""
    return df.select(*[col(c).alias(qualified(alias, c)) for c in df.columns])


@dataclass(frozen=True)
class JoinSpec:
    """A right table of a star join, matched on main.left_field = right.right_field."""

    frame: DataFrame
    alias: str
    left_field: str
    right_field: str


def integrate(main: DataFrame, main_alias: str, rights: Sequence[JoinSpec]) -> DataFrame:
    """Star of left outer equi-joins on the main table, every column renamed ``alias^column``.

    NULL keys never match; repeated keys multiply rows. The join strategy is Spark's:
    AQE turns a join into a broadcast when the runtime size of a side is under the
    broadcast threshold and splits skewed partitions otherwise.
    """
    require_columns(main, [r.left_field for r in rights], "main key")
    out = with_alias(main, main_alias)
    for spec in rights:
        require_columns(spec.frame, [spec.right_field], "right key")
        right = with_alias(spec.frame, spec.alias)
        cond = col(qualified(main_alias, spec.left_field)) == col(qualified(spec.alias, spec.right_field))
        out = out.join(right, cond, "left")
    return out


@dataclass(frozen=True)
class ChainLink:
    """A left join whose key may come from any table joined before it."""

    frame: DataFrame
    alias: str
    left_column: str
    right_field: str


def enrich_chain(main: DataFrame, main_alias: str, links: Sequence[ChainLink],
                 ages: Sequence[tuple[str, str]] = (), as_of: dt.date | None = None) -> DataFrame:
    """Chain of left joins (each key may come from an earlier right table), plus ages in days.

    ``ages`` pairs an output name with a qualified timestamp column; the age is the
    number of days from its UTC date to ``as_of``.
    """
    out = with_alias(main, main_alias)
    for link in links:
        require_columns(out, [link.left_column], "chain key")
        right = with_alias(link.frame, link.alias)
        out = out.join(right, col(link.left_column) == col(qualified(link.alias, link.right_field)), "left")
    if ages:
        if as_of is None:
            raise ValueError("ages need an as_of date")
        out = out.select("*", *[F.datediff(F.lit(as_of), utc_date(c)).alias(n) for n, c in ages])
    return out


# ---------------------------------------------------------------- grouping

STAT_MODES = ("key", "count", "sum", "avg", "max", "min")


@dataclass(frozen=True)
class Stat:
    """One output of a grouped statistic. ``mode`` is one of STAT_MODES; count ignores ``source``."""

    name: str
    source: str | None
    mode: str


def group_stats(df: DataFrame, group_by: Sequence[str], stats: Sequence[Stat]) -> DataFrame:
    """All statistics in one aggregation; statistics come first, then the group keys.

    NULL keys form their own group. ``key`` copies a group key under another name.
    """
    require_columns(df, group_by, "group key")
    aggs = []
    for s in stats:
        if s.mode not in STAT_MODES:
            raise ValueError(f"unknown statistic {s.mode!r}; use one of {STAT_MODES}")
        if s.mode == "count":
            aggs.append(F.count(F.lit(1)).alias(s.name))
            continue
        require_columns(df, [s.source])
        c = col(s.source)
        if s.mode == "key":
            if s.source not in group_by:
                raise ValueError(f"{s.source!r} is not a group key")
            aggs.append(F.first(c).alias(s.name))
        else:
            aggs.append(getattr(F, s.mode)(c).alias(s.name))
    grouped = df.groupBy(*[col(k) for k in group_by]).agg(*aggs)
    return grouped.select(*[col(s.name) for s in stats], *[col(k) for k in group_by])


def stamp_run_time(df: DataFrame, as_of: dt.datetime, time_column: str = "stat_time",
                   date_column: str | None = None, date_format: str = "yyyyMMdd") -> DataFrame:
    """Add the run time to every row: epoch seconds, and optionally formatted text in UTC."""
    if as_of.tzinfo is None:
        raise ValueError("as_of must be timezone-aware")
    seconds = int(as_of.timestamp())
    out = df.select("*", F.lit(seconds).cast("bigint").alias(time_column))
    if date_column:
        out = out.select("*", format_utc(F.timestamp_seconds(F.lit(seconds)), date_format).alias(date_column))
    return out


def dedup(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary whole row per key; NULL keys form one group.

    Planned as an aggregation with a partial step before the shuffle, so a hot key is
    reduced on each map task first.
    """
    valid = [k for k in keys if k in df.columns]
    return df.dropDuplicates(valid) if valid else df


# ---------------------------------------------------------------- union


@dataclass(frozen=True)
class UnionInput:
    """One input of a union and its ``(in_column, out_column)`` mappings; a None input gives NULL."""

    frame: DataFrame
    fields: Sequence[tuple[str | None, str]]


def union_mapped(inputs: Sequence[UnionInput]) -> DataFrame:
    """UNION ALL of inputs renamed to common names, combined by name.

    Raises unless every input maps to the same set of output names. An output fed by
    different types in different inputs has their common type if all are numbers, else it is text.
    """
    if not inputs:
        raise ValueError("no inputs")
    names = [o for _, o in inputs[0].fields]
    for u in inputs[1:]:
        if sorted(o for _, o in u.fields) != sorted(names):
            raise ValueError("every input must map to the same output columns")
    types: dict[str, set] = {n: set() for n in names}
    for u in inputs:
        for src, out in u.fields:
            if src and src in u.frame.columns:
                types[out].add(u.frame.schema[src].dataType)
    numbers = {n for n, t in types.items() if len(t) > 1 and all(isinstance(x, NumericType) for x in t)}
    chosen = {n: (next(iter(t)) if len(t) == 1 else StringType()) for n, t in types.items()}
    frames = []
    for u in inputs:
        mapping = {out: src for src, out in u.fields}
        exprs = []
        for n in names:
            src = mapping[n]
            value = col(src) if src and src in u.frame.columns else F.lit(None)
            exprs.append((value if n in numbers else value.cast(chosen[n])).alias(n))  # a union widens numbers itself
        frames.append(u.frame.select(*exprs))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
