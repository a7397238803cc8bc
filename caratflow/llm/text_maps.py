"""Running numpy and plain Python over a text column, in pieces of bounded size.

``map_texts`` hands a function one piece of the column at a time, so memory
depends on the piece size (or one longer text), not on Spark's batch size.
The byte helpers find words and hash spans of many texts at once.
"""
from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

PIECE_BYTES = 2 << 20


def map_texts(docs: DataFrame, find: Callable[[], Callable[[pa.Array], list]], found: str,
              keep: Sequence[str] = ("*",), text: str = "text") -> DataFrame:
    """Add what ``find`` sees in each text to the rows of ``docs``.

    ``find()`` runs once per task and returns a function from a string array
    to one list or array per field of the DDL schema ``found``.  The result
    has a struct ``row`` with the columns ``keep`` and the found fields beside
    it, so no column of ``docs`` can clash with them.
    """
    packed = docs.select(F.struct(*keep).alias("row"), F.col(text).cast("string").alias("text"))
    fields = StructType.fromDDL(found)
    schema = StructType([StructField("row", packed.schema["row"].dataType), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type
        types = [to_arrow_type(f.dataType) for f in fields]
        look = find()
        for batch in batches:
            for piece in pieces_of(batch):
                columns = look(piece.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("row"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                    names=schema.names)

    return packed.mapInArrow(run, schema)


def pieces_of(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of at most PIECE_BYTES of text, or one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False),
                     dtype=np.int64)
    start, before = 0, 0
    while start < len(ends):
        stop = max(start + 1, int(np.searchsorted(ends, before + PIECE_BYTES, "right")))
        yield batch.slice(start, stop - start)
        start, before = stop, int(ends[stop - 1])


def packed_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offsets of each (null: empty)."""
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    return np.frombuffer(data or b"", np.uint8)[at[0]:at[-1]], at - at[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of runs of word bytes, and each text's first word number.

    ``is_word`` says for each of the 256 byte values whether words contain it.
    Words never cross from one text to the next.
    """
    inside = is_word[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | cut[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_power_tables: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    if len(_power_tables.get(base, ())) < n:
        table = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        table[0] = 1
        _power_tables[base] = np.cumprod(table)
    return _power_tables[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes data[start:end] for many spans at once.

    Sums of byte values times powers of an odd base (modulo 2^64) are kept for
    every prefix; a span is the difference of two, shifted back to power 0.
    """
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, len(data)), out=sums[1:])
    back = _powers(pow(_BASE, -1, 2**64), len(data) + 1)
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * back[starts])
