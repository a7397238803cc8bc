"""Removing passages that repeat across documents, byte for byte.

A suffix array would sort every position of the corpus by the text that follows.
Only repeated strings matter here, so positions are sorted by the hash (their
rank) of a growing piece of text, and leave as soon as that piece is unique:

1. Neighbouring positions travel as one run, held together by an anchor, a short
   string inside all of theirs that is chosen by its content alone.  Equal
   strings have equal anchors.  Runs are sorted by the 37 bytes at the anchor.
2. Runs whose whole text repeats are settled at once.  The first of them, and
   runs that share only those 37 bytes, are cut into cells of 8 positions, which
   are sorted by the 93 bytes that all strings of a cell contain.
3. What is left then is cut into positions and sorted by all 100 bytes.

Sorting deals rows out by ranges, so a passage in very many documents spreads
over several tasks.  Groups that reach the edge of a batch are passed on to the
next round; after the last one, few are left and an aggregation settles them.
"""
from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caratflow.llm.text_maps import packed_bytes, pieces_of, span_hasher
from caratflow.session import new_run_dir

SEED = 16  # bytes that choose an anchor
WINDOW = 64  # starts that compete for one

CELLS = (8, 1)  # positions that stay together in the later rounds

# n neighbouring starts in one text, and the position of their anchor
_RUN = "doc long, twin int, start int, n int, anchor int"
# hashes of the bytes that all their strings contain, and of all bytes that any does
_RANKED = f"{_RUN}, core long, hull long"


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts earlier.

    Earlier means in a document with a smaller doc_id, or before in the same one.
    All strings are judged on the texts as given, and overlapping ones count.
    Returns (doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept), one row per
    row of ``docs``.  ``kept`` is what remains of the UTF-8 bytes where something
    was removed, else null; it may start or end within a character.  A null text
    is empty.  A null doc_id comes after all others.  Rows that repeat an id and
    text are one document, and all get its result.  ``length`` is at least 80.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "repeats")
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc"),
                        F.hash(text).alias("twin"), text.alias("text"))
    runs = texts.select("doc", "twin", "text").mapInArrow(lambda batches: _find_runs(batches, length), _RANKED)
    runs = _settled(runs, f"{folder}/runs")
    (texts.join(_by_document(runs), ["doc", "twin"], "left")  # only texts with repeats are kept at hand
     .select("doc_id", "doc", "twin", "runs", F.when(F.col("runs").isNotNull(), F.col("text")).alias("text"),
             F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha256"))
     .write.parquet(f"{folder}/texts"))
    texts = spark.read.parquet(f"{folder}/texts")

    unsettled = texts.filter(F.exists("runs", lambda r: r["core"].isNotNull())).select("doc", "twin", "text", "runs")
    rounds = []
    for cell in CELLS:
        cells = unsettled.mapInArrow(lambda batches, cell=cell: _cut_runs(batches, length, cell), _RANKED)
        rounds.append(_settled(cells, f"{folder}/cells-{cell}"))
        unsettled = texts.select("doc", "twin", "text").join(
            _by_document(rounds[-1].filter("core is not null")), ["doc", "twin"])
    edge = rounds[-1].filter("core is not null")
    place = F.struct("doc", "start", "twin")
    first = edge.groupBy("core").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first <> last")
    later = edge.join(first, "core").filter(place != F.col("first"))
    repeats = later.withColumn("core", F.lit(None).cast("long")).select(edge.columns)
    for found in rounds:
        repeats = repeats.unionByName(found.filter("core is null"))
    repeats = _by_document(repeats).withColumnRenamed("runs", "cells")
    return texts.join(repeats, ["doc", "twin"], "left").select(
        "doc_id", "n_bytes", "sha256", "text", "runs", "cells").mapInArrow(
        lambda batches: _cut(batches, length),
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def _settled(runs: DataFrame, folder: str) -> DataFrame:
    """Sort runs by rank, then by their place in the corpus, and write what isn't unique."""
    order = ["core", "hull", "doc", "start", "twin"]
    (runs.repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(_settle, f"{_RUN}, core long").write.parquet(folder))
    return runs.sparkSession.read.parquet(folder)


def _by_document(runs: DataFrame) -> DataFrame:
    return runs.groupBy("doc", "twin").agg(F.collect_set(F.struct("start", "n", "anchor", "core")).alias("runs"))


def _columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch.column(name).to_numpy(zero_copy_only=False) for name in names]


def _find_runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces_of(batch):
            data, offsets = packed_bytes(piece.column("text"))
            first, last, anchor = anchored_runs(data, offsets, length)
            text = np.searchsorted(offsets, first, "right") - 1
            yield _ranked(piece, data, offsets, text, first, last, anchor, anchor, anchor + length - WINDOW + 1, length)


def _cut_runs(batches: Iterator[pa.RecordBatch], length: int, cell: int) -> Iterator[pa.RecordBatch]:
    """Cut unsettled runs into cells, which are counted from the anchor."""
    for batch in batches:
        for piece in pieces_of(batch):
            data, offsets = packed_bytes(piece.column("text"))
            runs = piece.column("runs")
            text = np.repeat(np.arange(len(piece)), runs.value_lengths().to_numpy(zero_copy_only=False))
            runs = runs.flatten()
            open_ = runs.field("core").is_valid().to_numpy(zero_copy_only=False)
            text = text[open_]
            first, n, anchor = (runs.field(c).to_numpy(zero_copy_only=False)[open_].astype(np.int64)
                                for c in ("start", "n", "anchor"))
            nearest, farthest = (anchor - first - n + 1) // cell, (anchor - first) // cell
            parts = farthest - nearest + 1
            run = np.repeat(np.arange(len(n)), parts)
            number = np.repeat(nearest + parts - np.cumsum(parts), parts) + np.arange(len(run))
            text, anchor = text[run], anchor[run] + offsets[text[run]]
            first, n = first[run] + offsets[text], n[run]
            low, high = anchor - (number + 1) * cell + 1, anchor - number * cell
            yield _ranked(piece, data, offsets, text, np.maximum(first, low), np.minimum(first + n - 1, high), anchor,
                          high, low + length, length)


def _ranked(piece: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, text: np.ndarray, first: np.ndarray,
            last: np.ndarray, anchor: np.ndarray, core: np.ndarray, core_end: np.ndarray, length: int) -> pa.RecordBatch:
    span_hash = span_hasher(data)
    doc, twin = _columns(piece, "doc", "twin")
    return pa.RecordBatch.from_pydict({
        "doc": doc[text], "twin": twin[text], "start": (first - offsets[text]).astype(np.int32),
        "n": (last - first + 1).astype(np.int32), "anchor": (anchor - offsets[text]).astype(np.int32),
        "core": span_hash(core, core_end).view(np.int64), "hull": span_hash(first, last + length).view(np.int64)})


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of starts of ``length``-byte strings that share an anchor, as (first, last, anchor).

    The anchor is the 16-byte string with the smallest hash among those that start
    at one of the first 64 positions of the string, the leftmost if there are several.
    Strings never cross from one text to the next.
    """
    size = len(data)
    whole = np.zeros(size + 1, np.int64)
    long = np.diff(offsets) >= length
    whole[offsets[:-1][long]] += 1
    whole[offsets[1:][long] - length + 1] -= 1
    starts = np.flatnonzero(np.cumsum(whole))  # of strings that end within their text
    if not len(starts):
        return starts, starts, starts
    at = np.arange(size - SEED + 1)
    span_hash = span_hasher(data)
    bits = np.uint64(size.bit_length())
    rank = np.full(size + WINDOW, 2**64 - 1, np.uint64)
    rank[at] = span_hash(at, at + SEED) >> bits << bits | at.astype(np.uint64)
    reach = 1
    while reach < WINDOW:
        rank = np.minimum(rank[:-reach], rank[reach:])
        reach *= 2
    anchor = (rank[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = _changes(starts - np.arange(len(starts)), anchor)
    return starts[new], starts[np.append(new[1:], True)], anchor[new]


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before; the first does."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return new


def _later(new: np.ndarray, *place: np.ndarray) -> np.ndarray:
    """Whether each row stands at another place than the first of its group."""
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    return np.any([p != p[first] for p in place], axis=0)


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats of whole runs (core null), and runs that still need their text.  Unique ones leave."""
    for batch in batches:
        if not len(batch):
            continue
        doc, twin, start, core, hull = _columns(batch, "doc", "twin", "start", "core", "hull")
        new = _changes(core, hull)
        later = _later(new, doc, start, twin)
        group = np.cumsum(_changes(core)) - 1
        shared = np.bincount(group, new) > 1
        shared[[0, -1]] = True  # may go on in another batch
        chosen = later | (new & shared[group])
        out = batch.filter(pa.array(chosen)).select(["doc", "twin", "start", "n", "anchor"])
        yield pa.RecordBatch.from_arrays([*out.columns, pa.array(core[chosen], mask=later[chosen])],
                                         names=[*out.schema.names, "core"])


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Leave out the bytes that repeated strings cover."""
    for batch in batches:
        for piece in pieces_of(batch):
            data, offsets = packed_bytes(piece.column("text"))
            edges = np.zeros(len(data) + 1, np.int64)
            for name in ("runs", "cells"):
                lists = piece.column(name)
                text = np.repeat(np.arange(len(piece)), pc.fill_null(lists.value_lengths(), 0).to_numpy(zero_copy_only=False))
                runs = lists.flatten()
                settled = runs.field("core").is_null().to_numpy(zero_copy_only=False)
                start, n = (runs.field(c).to_numpy(zero_copy_only=False)[settled] for c in ("start", "n"))
                start = start + offsets[text[settled]]
                np.add.at(edges, start, 1)
                np.add.at(edges, start + n - 1 + length, -1)
            gone = np.cumsum(edges[:-1]) > 0
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            firsts = offsets[:-1][np.diff(offsets) > 0]
            opens[firsts] = gone[firsts]
            n_removed, n_spans = (np.diff(np.append(0, np.cumsum(x))[offsets]) for x in (gone, opens))
            kept = [data[a:b][~gone[a:b]].tobytes() if n else None
                    for a, b, n in zip(offsets[:-1], offsets[1:], n_removed, strict=True)]
            sha256 = [whole if k is None else hashlib.sha256(k).hexdigest()
                      for k, whole in zip(kept, piece.column("sha256").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), piece.column("n_bytes"), pa.array(n_removed), pa.array(n_spans),
                 pa.array(sha256, pa.string()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
