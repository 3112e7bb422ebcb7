"""Master records: one record per key, each field from the first ranked source with a value."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steward.columns import as_text, col, require_columns
from steward.operators.ranking import keep_first
from steward.operators.relational import JoinSpec, integrate, qualified


@dataclass(frozen=True)
class MasterField:
    """A master column and its ranked sources as ``alias^column`` names."""

    name: str
    sources: Sequence[str]


def pick_sources(df: DataFrame, fields: Sequence[MasterField]) -> DataFrame:
    """First non-NULL source per field; sources of mixed types are compared as text.

    A field with no source is a NULL text column.
    """
    out = []
    for f in fields:
        present = [s for s in f.sources if s]
        if not present:
            out.append(F.lit(None).cast("string").alias(f.name))
            continue
        require_columns(df, present, "master source")
        types = {df.schema[s].dataType for s in present}
        values = [col(s) if len(types) == 1 else as_text(s) for s in present]
        out.append((F.coalesce(*values) if len(values) > 1 else values[0]).alias(f.name))
    return df.select(*out)


def build_master(main: DataFrame, main_alias: str, rights: Sequence[JoinSpec], fields: Sequence[MasterField],
                 keys: Sequence[str], tie_break: Sequence[Column] = ()) -> DataFrame:
    """Star of left joins, then first-valued sources, then one record per master key.

    Every right table is first cut to one row per join key (a partial top-1 before any
    shuffle), and so is the main table to one row per master key if that key holds all
    join keys. A key repeated on several sides then never multiplies into all its
    combinations, and the survivor is still one whole combination of its key. Without a
    master key all combinations stay.
    """
    require_columns(main, [r.left_field for r in rights])
    if not [k for k in keys if k != "id"]:
        return pick_sources(integrate(main, main_alias, rights), fields)
    rights = [JoinSpec(keep_first(r.frame, [r.right_field], [col(c) for c in r.frame.columns[:1]]),
                       r.alias, r.left_field, r.right_field) for r in rights]
    if {r.left_field for r in rights} <= set(keys):
        main = dedup_master(main, keys, list(tie_break) or [col(c) for c in main.columns[:1]])
        return pick_sources(integrate(main, main_alias, rights), fields)
    joined = integrate(main, main_alias, rights)
    named = joined.select("*", *[col(qualified(main_alias, k)).alias(k) for k in keys])
    return pick_sources(dedup_master(named, keys, [col(c) for c in joined.columns]), fields)


def dedup_master(df: DataFrame, keys: Sequence[str], tie_break: Sequence[Column]) -> DataFrame:
    """One record per primary key, ignoring a key column called ``id``; no key keeps all rows."""
    real = [k for k in keys if k != "id"]
    if not real:
        return df
    return keep_first(df, real, list(tie_break))
