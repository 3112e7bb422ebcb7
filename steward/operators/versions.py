"""Compare two versions of a table, row by row and column by column."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steward.columns import col, require_columns

ADDED, REMOVED, CHANGED = "added", "removed", "changed"


def compare_versions(before: DataFrame, after: DataFrame, keys: Sequence[str], columns: Sequence[str],
                     removed: bool = True) -> DataFrame:
    """Rows that differ between two versions: the keys, ``change`` and ``changed_columns``.

    ``change`` is added, removed or changed. ``changed_columns`` names the ``columns`` that differ, in their
    order; NULL equals NULL, also in a key. An added or removed row lists them all. Keys are unique in each
    version. Without ``removed``, ``after`` may hold just the rows that a load touched.
    """
    require_columns(before, [*keys, *columns])
    require_columns(after, [*keys, *columns])
    old = before.select(*[col(c).alias(f"__old_{i}") for i, c in enumerate([*keys, *columns])], F.lit(True).alias("__was"))
    new = after.select(*[col(c).alias(f"__new_{i}") for i, c in enumerate([*keys, *columns])], F.lit(True).alias("__is"))
    same = reduce(and_, [F.col(f"__old_{i}").eqNullSafe(F.col(f"__new_{i}")) for i in range(len(keys))])
    both = old.join(new, same, "full" if removed else "right")
    change = F.when(F.col("__was").isNull(), ADDED).when(F.col("__is").isNull(), REMOVED).otherwise(CHANGED)
    differing = F.array_compact(F.array(*[
        F.when((change != CHANGED) | ~F.col(f"__old_{i}").eqNullSafe(F.col(f"__new_{i}")), F.lit(c))
        for i, c in enumerate(columns, len(keys))]))
    return (both.select(*[F.when(F.col("__is"), F.col(f"__new_{i}")).otherwise(F.col(f"__old_{i}")).alias(k) for i, k in enumerate(keys)],
                        change.alias("change"), differing.alias("changed_columns"))
            .where((F.col("change") != CHANGED) | (F.size("changed_columns") > 0)))
