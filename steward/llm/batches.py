"""Arrow batches of texts, cut into slices of bounded size before Python works on them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

SLICE_BYTES = 8 << 20


def _bytes_each(column: pa.Array) -> np.ndarray:
    """Size of each text, or of each list of 32-bit numbers."""
    size = pc.multiply(pc.list_value_length(column), 4) if pa.types.is_list(column.type) else pc.binary_length(column)
    return pc.fill_null(size, 0).to_numpy(zero_copy_only=False)


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in order, each slice with at most ``limit`` bytes in ``column`` or one row."""
    for batch in batches:
        ends = np.cumsum(_bytes_each(batch.column(column)), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


def map_texts(docs: DataFrame, work: Callable[[pa.RecordBatch], dict], schema: str, keep: Sequence[str] = ("doc_id",),
              limit: int = SLICE_BYTES, **columns: Column) -> DataFrame:
    """Columns ``keep`` of every row, then those that ``work`` makes from slices of ``limit`` bytes.

    ``work`` sees ``keep``, ``text`` and the extra ``columns``; it returns new columns by name, one value
    per row, in the order of ``schema``. A kept column named like a new one gives way to it.
    """
    new = [part.split()[0] for part in schema.split(", ")]
    keep = [c for c in keep if c not in new]
    seen = docs.select(*keep, *[docs[c] for c in {"text"} - set(keep)], *[c.alias(name) for name, c in columns.items()])
    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)

    def run(batches):
        for part in slices(batches, "text", limit):
            yield pa.RecordBatch.from_pydict({**{c: part.column(c) for c in keep}, **work(part)})

    return seen.mapInArrow(run, f"{kinds}, {schema}")


def map_token_ids(encoded: DataFrame, decode: Callable[[np.ndarray], str], limit: int = SLICE_BYTES) -> DataFrame:
    """Every row of ``encoded`` with what ``decode`` makes of its ``token_ids`` as ``text``, NULL for NULL."""
    own = encoded.drop("text")
    names = own.columns
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema)

    def run(batches):
        for part in slices(batches, "token_ids", limit):
            texts = [decode(ids.values.to_numpy()) if ids.is_valid else None for ids in part.column("token_ids")]
            yield pa.RecordBatch.from_pydict({**{c: part.column(c) for c in names}, "text": pa.array(texts, pa.string())})

    return own.mapInArrow(run, f"{kinds}, text string")


def segment_sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``, each run ending before its entry in ``ends``; runs may be empty."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[ends] - total[np.concatenate([[0], ends[:-1]])] if len(ends) else np.zeros(0, np.int64)


def number_words(words: Iterable[str]) -> tuple[np.ndarray, list[str]]:
    """A number for each word, equal for equal ones, and the distinct words in that order.

    Unlike pandas, this tells apart words that differ only after a NUL character.
    """
    place: dict[str, int] = {}
    codes = np.fromiter((place.setdefault(w, len(place)) for w in words), np.int64)
    return codes, [*place]
