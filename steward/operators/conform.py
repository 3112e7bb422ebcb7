"""Conforming rows to a target contract: names, lenient casts, required columns, data standards."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from steward.columns import EXACT, as_text, col, require_columns


@dataclass(frozen=True)
class TargetColumn:
    """One column of a target contract."""

    name: str
    type: str
    length: int | None = None
    scale: int | None = None
    not_null: bool = False
    primary_key: bool = False
    standard: str | None = None


@dataclass(frozen=True)
class Contract:
    """A target table's columns, in order."""

    columns: Sequence[TargetColumn]

    def __getitem__(self, name: str) -> TargetColumn:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def keys(self) -> list[str]:
        """Primary-key columns, leaving out a surrogate column called ``id``."""
        return [c.name for c in self.columns if c.primary_key and c.name != "id"]


def spark_type(column: TargetColumn) -> str:
    """The Spark type of a declared column type."""
    t = column.type.lower()
    if t in ("int", "integer"):
        return "int"
    if t == "bigint":
        return "bigint"
    if t in ("tinyint", "smallint"):
        return "smallint"
    if t == "decimal":
        if column.length and column.scale is not None:
            return f"decimal({column.length},{column.scale})"
        return "double"
    if t in ("double", "float", "date", "timestamp", "boolean"):
        return t
    return "string"


_INTEGRAL = {"int", "bigint", "smallint"}


def lenient_cast(c: Column, source_type: DataType, target: str) -> Column:
    """Cast that never fails: unparsable text is NULL.

    Text to an integer goes through an exact decimal, so '12.7' becomes 12; text to a decimal
    is rounded half up once, to the target scale; nested values become JSON text.
    """
    if target == "string":
        if isinstance(source_type, (StructType, ArrayType, MapType)):
            return F.to_json(c)
        return c.cast("string")
    if target in _INTEGRAL or target.startswith("decimal"):
        if isinstance(source_type, StringType):
            return (c.try_cast(EXACT) if target in _INTEGRAL else c).try_cast(target)
        return c.try_cast(target)
    return c.try_cast(target)


def conform_to_target(df: DataFrame, mappings: Sequence[tuple[str, str]], contract: Contract) -> DataFrame:
    """Rename ``(source, target)`` pairs and cast to the contract's types.

    A mapping whose source column is absent is left out.
    """
    exprs = []
    for source, target in mappings:
        if source not in df.columns:
            continue
        spec = contract[target]
        exprs.append(lenient_cast(col(source), df.schema[source].dataType, spark_type(spec)).alias(target))
    if not exprs:
        raise ValueError("no mapping has a source column")
    return df.select(*exprs)


def coalesce_sources(df: DataFrame, fields: Sequence[tuple[str, Sequence[str]]], contract: Contract) -> DataFrame:
    """Each target column takes the first non-NULL of its ranked source columns.

    An empty string counts as a value. Sources of different types are compared as
    text. A field with no present source is left out. The result is cast to the
    contract's types.
    """
    exprs = []
    for target, sources in fields:
        present = [s for s in sources if s and s in df.columns]
        if not present:
            continue
        types = {df.schema[s].dataType for s in present}
        values = [col(s) if len(types) == 1 else as_text(s) for s in present]
        merged = F.coalesce(*values) if len(values) > 1 else values[0]
        merged_type = next(iter(types)) if len(types) == 1 else StringType()
        exprs.append(lenient_cast(merged, merged_type, spark_type(contract[target])).alias(target))
    return df.select(*exprs)


def enforce_not_null(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop rows with NULL in a required column; an absent required column raises."""
    require_columns(df, required, "required column")
    cond = F.lit(True)
    for c in required:
        cond = cond & col(c).isNotNull()
    return df.where(cond)


@dataclass(frozen=True)
class StandardRule:
    """``column`` must hold a code of data standard ``standard``."""

    column: str
    standard: str


def enforce_domains(df: DataFrame, rules: Sequence[StandardRule], standards: DataFrame,
                    name_col: str = "standard_name", code_col: str = "code",
                    not_null_col: str = "not_null") -> DataFrame:
    """Keep rows whose coded columns hold allowed codes of their data standard.

    ``standards`` has one row per (standard, code) and a not-null flag. NULL passes a
    standard unless it is not-null. Each rule is a null-safe left-semi join against the
    standard's distinct codes (plus a NULL code when NULL is allowed), so a standard of
    any size works: Spark broadcasts a small code list and shuffles a large one. A rule whose
    standard has no row raises, so that a mistyped name doesn't drop every row.
    """
    require_columns(df, [r.column for r in rules])
    wanted = {r.standard for r in rules}
    known = standards.where(col(name_col).isin(list(wanted))).select(col(name_col)).distinct().collect()
    if missing := wanted - {row[0] for row in known}:
        raise ValueError(f"unknown data standard(s) {sorted(missing)}")
    for r in rules:
        listed = standards.where(col(name_col) == F.lit(r.standard))
        codes = listed.select(col(code_col).cast("string").alias("__code")).distinct()
        null_ok = (listed.groupBy(col(name_col)).agg(F.bool_or(col(not_null_col)).alias("__nn"))
                   .where(~F.coalesce(F.col("__nn"), F.lit(False)))
                   .select(F.lit(None).cast("string").alias("__code")))
        allowed = codes.unionByName(null_ok)
        df = df.join(allowed, as_text(r.column).eqNullSafe(F.col("__code")), "left_semi")
    return df


def require_rows(df: DataFrame, what: str = "load") -> None:
    """Raise when ``df`` has no row (one short job that stops at the first row)."""
    if df.isEmpty():
        raise ValueError(f"{what}: no row survives the checks; nothing would be written")
