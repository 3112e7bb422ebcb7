"""The masking step: one rule per column, the first rule for a column wins.

A rule with an unknown kind, an unknown mode or an absent column raises: a typo must
stop the job, never publish data unmasked.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from steward.columns import col, require_columns
from steward.functions import masking


@dataclass(frozen=True)
class MaskRule:
    """Mask ``column`` as ``kind`` (NAME, IDCARD or PHONE); IDCARD needs ``mode`` 1 or 2."""

    column: str
    kind: str
    mode: int | None = None


def mask(df: DataFrame, rules: Sequence[MaskRule]) -> DataFrame:
    """Mask columns in place; columns keep their position."""
    chosen: dict[str, MaskRule] = {}
    for r in rules:
        if r.kind not in masking.MASKS:
            raise ValueError(f"unknown masking kind {r.kind!r}; use one of {sorted(masking.MASKS)}")
        if r.kind == "IDCARD" and r.mode not in masking.ID_MASK_SHAPES:
            raise ValueError(f"ID masking needs mode 1 or 2, not {r.mode!r}")
        chosen.setdefault(r.column, r)
    require_columns(df, list(chosen))

    def masked(name: str):
        r = chosen[name]
        fn = masking.MASKS[r.kind]
        return (fn(col(name), r.mode) if r.kind == "IDCARD" else fn(col(name))).alias(name)

    return df.select(*[masked(c) if c in chosen else col(c) for c in df.columns])
