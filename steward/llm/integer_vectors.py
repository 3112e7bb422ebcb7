"""Vectors as whole numbers, so that distances and products are exact and the same on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Doubles hold whole numbers up to here without rounding.
EXACT_LIMIT = 1 << 53


def integer_vectors(vectors: DataFrame, scale: int, parts: int = 1) -> tuple[DataFrame, int]:
    """Rows whose vector is whole, with ``point``: each component times ``scale``, rounded down; and the points' length.

    Vectors that are NULL or hold a NULL or non-finite component go. Shorter vectors are filled up with
    zeros, and so are all of them to a multiple of ``parts``. Components so large that sums of squares
    would round raise an error. The other columns stay, ``embedding`` goes.
    """
    number = lambda v: v.isNotNull() & (F.abs(v) < F.lit(float("inf")))
    kept = vectors.where(F.col("embedding").isNotNull() & F.forall("embedding", number))
    kept = kept.withColumn("point", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))).drop("embedding")
    size, peak = kept.agg(F.max(F.size("point")), F.max(F.array_max(F.transform("point", lambda x: F.abs(x))))).first()
    size = -(-(size or 0) // parts) * parts
    if 4 * size * (peak or 0) ** 2 >= EXACT_LIMIT:
        raise ValueError(f"components up to {peak} are too large to compare {size} of them exactly; use a smaller scale")
    filled = F.concat("point", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("point")))
    return kept.withColumn("point", filled.cast("array<int>")), size


def matrix(points: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """One row of doubles per point."""
    flat = points.combine_chunks() if isinstance(points, pa.ChunkedArray) else points
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(points), size)
