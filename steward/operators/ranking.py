"""Window operators: top-1 per group, lag differences and row ids.

Top-1 per group is ``row_number() = 1``, which Spark plans with a partial group
limit before the shuffle, so a hot key sends one row per map task, not all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampNTZType, TimestampType

from steward.columns import as_decimal, col, require_columns


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group by ``order``; no helper column remains.

    ``order`` must be a total order within a group (end it with a unique column) for
    the survivor to be repeatable.
    """
    require_columns(df, keys, "key column")
    w = Window.partitionBy(*[col(k) for k in keys]).orderBy(*order)
    rank = "__steward_rank"
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)


SHORTEST, LONGEST = "LESS", "GREATER"


def dedup_by_length(df: DataFrame, keys: Sequence[str], column: str, mode: str,
                    tie_break: Sequence[Column]) -> DataFrame:
    """Keep the row with the shortest (``LESS``) or else the longest text per key; NULL has length 0."""
    length = F.coalesce(F.char_length(col(column)), F.lit(0))
    first = length.asc() if mode == SHORTEST else length.desc()
    return keep_first(df, keys, [first, *tie_break])


EARLIEST = "GREATER"


def dedup_by_date(df: DataFrame, keys: Sequence[str], column: str, mode: str,
                  tie_break: Sequence[Column]) -> DataFrame:
    """``GREATER`` keeps the earliest value (NULL first); any other mode keeps the latest (NULL last)."""
    c = col(column)
    first = c.asc_nulls_first() if mode == EARLIEST else c.desc_nulls_last()
    return keep_first(df, keys, [first, *tie_break])


SMALLEST = "MIN"


def dedup_by_number(df: DataFrame, keys: Sequence[str], column: str, mode: str,
                    tie_break: Sequence[Column]) -> DataFrame:
    """``MIN`` keeps the smallest value (NULL counts as smallest); any other mode keeps the largest."""
    c = col(column)
    first = c.asc_nulls_first() if mode == SMALLEST else c.desc_nulls_last()
    return keep_first(df, keys, [first, *tie_break])


def with_row_id(df: DataFrame, name: str = "row_id", key: str | None = None) -> DataFrame:
    """Give every row a distinct, non-NULL long id that reports can refer to.

    Uses the caller's unique key when given; otherwise an id made of the partition
    index and the position within it, computed where the rows are, with no shuffle.
    On a file scan the ids are the same each time the plan runs.
    """
    value = col(key).cast("bigint") if key else F.monotonically_increasing_id()
    return df.select(value.alias(name), "*")


BACK = "BACK"


def lag_difference(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str | Column],
                   columns: Sequence[tuple[str, str, int]], rule: str = BACK,
                   bucket: Column | None = None) -> DataFrame:
    """Exact difference between each row and the previous row of its group.

    ``columns`` holds ``(source, new_column, scale)``; values are read as exact decimals
    (surrounding spaces allowed) and the difference is rounded half up to ``scale`` and
    written as text with that many decimals. ``BACK`` is current minus previous; any
    other rule is previous minus current. The first row of a group, or a NULL operand,
    gives NULL. Rows are ordered by ``order_by`` ascending with NULL first.

    ``bucket`` splits each group into ordered pieces (for example the day of the order
    time, which must not decrease along the order). Each piece is its own window task,
    so a group holding a large share of the rows is spread over many tasks; the first
    row of a piece takes its previous value from the last row of the piece before it,
    looked up in a small per-piece summary.
    """
    require_columns(df, [s for s, _, _ in columns] + list(partition_by))
    scales = {}
    for _, _, s in columns:
        scales[s] = max(0, s or 0)

    values = {src: as_decimal(src, 38, 10) for src, _, _ in columns}
    plain = [col(c) for c in order_by]
    sort = [c.asc_nulls_first() for c in plain]

    def diff(cur: Column, prev: Column, scale: int) -> Column:
        d = (cur - prev) if rule == BACK else (prev - cur)
        return F.round(d, scale).cast(f"decimal(38,{scale})").cast("string")

    if bucket is None:
        w = Window.partitionBy(*[col(p) for p in partition_by]).orderBy(*sort)
        out = [diff(values[src], F.lag(values[src]).over(w), max(0, scale or 0)).alias(new)
               for src, new, scale in columns]
        return df.select("*", *out)

    piece = "__steward_piece"
    keyed = df.select("*", bucket.alias(piece))
    keys = [col(p) for p in partition_by]
    w_piece = Window.partitionBy(*keys, F.col(piece)).orderBy(*sort)
    first_flag = "__steward_first"
    inner = keyed.select(
        "*",
        (F.row_number().over(w_piece) == 1).alias(first_flag),
        *[F.lag(values[src]).over(w_piece).alias(f"__prev_{i}") for i, (src, _, _) in enumerate(columns)],
        *[values[src].alias(f"__cur_{i}") for i, (src, _, _) in enumerate(columns)],
    )
    order_key = _packed_order(df, order_by) if len(order_by) == 2 else None
    order_key = order_key if order_key is not None else F.struct(*plain)
    summary = keyed.groupBy(*keys, F.col(piece)).agg(
        *[F.max_by(values[src], order_key).alias(f"__last_{i}") for i, (src, _, _) in enumerate(columns)])
    w_summary = Window.partitionBy(*keys).orderBy(F.col(piece).asc_nulls_first())
    carried = summary.select(
        *partition_by, piece,
        *[F.lag(F.col(f"__last_{i}")).over(w_summary).alias(f"__carry_{i}") for i in range(len(columns))])
    names = [*partition_by, piece]
    carried = carried.select(*[col(n).alias(f"__key_{i}") for i, n in enumerate(names)],
                             *[f"__carry_{i}" for i in range(len(columns))])
    same = reduce(and_, [col(n).eqNullSafe(F.col(f"__key_{i}")) for i, n in enumerate(names)])  # NULL is a group too
    joined = inner.join(carried, same, "left")
    outs = []
    for i, (_, new, scale) in enumerate(columns):
        prev = F.when(F.col(first_flag), F.col(f"__carry_{i}")).otherwise(F.col(f"__prev_{i}"))
        outs.append(diff(F.col(f"__cur_{i}"), prev, max(0, scale or 0)).alias(new))
    return joined.select(*[col(c) for c in df.columns], *outs)



_NULL_TIME = -900_000_000_000_000_000
_SHIFT = 2**63


def _packed_order(df: DataFrame, order_by) -> Column | None:
    """(time, integer) ascending with NULL first, packed into one decimal(38,0), or None.

    A single fixed-width key lets Spark keep the per-piece maximum in a hash
    aggregate, updated in place, instead of sorting every row on the map side. Times
    are microseconds (NULL below any real time); the integer is shifted to be
    non-negative (NULL below any real value) and takes the low 20 digits.
    """
    first, second = order_by
    if not isinstance(first, str) or not isinstance(second, str):
        return None
    t0, t1 = df.schema[first].dataType, df.schema[second].dataType
    if not isinstance(t0, (TimestampType, TimestampNTZType)) or not isinstance(t1, IntegralType):
        return None
    micros = F.coalesce(F.unix_micros(col(first).cast("timestamp")), F.lit(_NULL_TIME))
    low = F.coalesce(col(second).cast("decimal(20,0)") + F.lit(Decimal(_SHIFT + 1)), F.lit(Decimal(0)))
    return (micros.cast("decimal(38,0)") * F.lit(Decimal(10**20)) + low).cast("decimal(38,0)")
