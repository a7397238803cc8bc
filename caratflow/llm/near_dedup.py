"""Near duplicates by HyperMinHash sketches of word shingles.

Each document's set of five-word shingles becomes 128 small registers.  Bands
of a few registers name buckets, and documents that share a bucket are compared:
first by the similarity that their registers suggest, corrected for registers
that agree by chance, then on their full shingle sets.  Linked documents form
components, of which the smallest doc_id stays.

Documents with equal sets are one node from the start.  A bucket is compared in
blocks of bounded size, each pair of blocks in a task of its own, and a task
returns only links that join what was apart, never all pairs.
"""
from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caratflow.llm.text_maps import map_texts, mix, packed_bytes, span_hasher, word_spans
from caratflow.operators.graph import components_of_pairs
from caratflow.session import new_run_dir

SHINGLE_WORDS = 5
REGISTERS = 128
MISSED = 1e-6  # accepted chance that a pair at the limit shares no bucket

_NOT_SPACE = np.array([not (b == 32 or 9 <= b <= 13) for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_PLACES = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)
_REGISTER_BITS = np.uint64(REGISTERS.bit_length() - 1)
_EDGES = np.arange(REGISTERS, dtype=np.uint64) << (np.uint64(64) - _REGISTER_BITS)
_DONORS = np.stack([np.random.default_rng(i).permutation(REGISTERS) for i in range(REGISTERS)])


def shingle_sets(texts: pa.Array, length: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes.

    A-Z count as lower case.  A text of fewer than ``length`` words (five at most) is one
    shingle; one without words, or null, has none.
    """
    data, offsets = packed_bytes(texts)
    data = _LOWER[data]
    starts, ends, firsts = word_spans(data, offsets, _NOT_SPACE)
    words = span_hasher(data)(starts, ends)
    shingles = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for place, factor in enumerate(_PLACES[:length]):
        shingles += words[place:place + len(shingles)] * factor
    shingles = mix(shingles)
    for a, b in zip(firsts[:-1], firsts[1:], strict=True):
        if b - a >= length:
            yield np.unique(shingles[a:b - length + 1])
        else:
            yield mix((words[a:b] * _PLACES[:b - a]).sum(keepdims=True) + np.uint64(b - a)) if b > a else words[:0]


def registers(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a sorted, non-empty shingle set.

    The leading bits of a hash name its register.  Of the smallest hash there we
    keep the number of leading zeros and ten mantissa bits, which are the upper
    bits of that number as a float.  An empty register copies a filled one,
    looked for in an order fixed for each register.
    """
    first = np.searchsorted(shingles, _EDGES)
    filled = first < np.append(first[1:], len(shingles))
    least = shingles[first[filled]] << _REGISTER_BITS
    packed = np.zeros(REGISTERS, np.uint16)
    packed[filled] = (least.astype(np.float64).view(np.uint64) >> np.uint64(42)).astype(np.uint16)
    if not filled.all():
        empty = np.flatnonzero(~filled)
        packed[empty] = packed[_DONORS[empty, filled[_DONORS[empty]].argmax(axis=1)]]
    return packed


_BAND_FACTORS = mix(np.arange(100, 100 + REGISTERS, dtype=np.uint64)) | np.uint64(1)


def band_width(percent: int) -> int:
    """Registers in a band: as many as leave pairs that overlap by ``percent`` a common band, but for ``MISSED``."""
    return max((n for n in range(2, REGISTERS) if (1 - (percent / 100) ** n) ** (REGISTERS // n) <= MISSED), default=1)


def band_keys(packed: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit key for each band of ``width`` registers."""
    bands = REGISTERS // width
    banded = packed[:bands * width].astype(np.uint64) * _BAND_FACTORS[:bands * width]
    return mix(banded.reshape(bands, width).sum(axis=1) + np.arange(bands, dtype=np.uint64)).view(np.int64)


def mark_near_copies(docs: DataFrame, percent: int = 85, block: int = 1000, keep: tuple[str, ...] = ()) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    Returns (doc_id, n_shingles, component_id, kept) and the columns ``keep``, one row per row of
    ``docs``.  ``component_id`` is the smallest doc_id that links reach, and the
    document with that id is kept.  A document without words is linked with
    nothing; one without an id neither, and it is kept.  Rows that repeat an id
    and text all get the same result.

    The bands are narrower for a lower ``percent``, so that they miss a pair at the
    limit less than once in a million times.
    ``block`` is the number of documents of one bucket that meet in a task,
    counted on each side.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-copies")
    width = band_width(percent)
    (map_texts(docs, lambda: partial(_sketch, width=width), "n_shingles long, node long, bands array<long>", keep=("doc_id", *keep))
     .select("row.*", "n_shingles", "node", "bands").write.parquet(f"{folder}/sketches"))
    sketches = spark.read.parquet(f"{folder}/sketches")
    nodes = sketches.filter("doc_id is not null and node is not null")
    _shared_buckets(nodes, block).write.parquet(f"{folder}/buckets")
    buckets = spark.read.parquet(f"{folder}/buckets")
    _links(docs, nodes, buckets, percent).write.parquet(f"{folder}/links")
    components = components_of_pairs(spark.read.parquet(f"{folder}/links"))
    labelled = (sketches.drop("bands").join(components, "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id")).filter("component is not null")
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return labelled.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"), *keep)


def drop_near_copies(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The documents that stay, with all their columns.

    Rows are dropped by id and text, so another text under the same id stays.
    """
    text = F.xxhash64("text")
    marked = mark_near_copies(docs.select("doc_id", "text", text.alias("text_hash")), percent, keep=("text_hash",))
    gone = marked.filter("not kept").select(F.struct("doc_id", "text_hash").alias("gone")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.struct("doc_id", text.alias("text_hash")).alias("document"))
    return rows.join(gone, F.col("document") == F.col("gone"), "left_anti").select("row.*")


def set_name(shingles: np.ndarray) -> int:
    """A 64-bit name for a whole shingle set."""
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sketch(texts: pa.Array, width: int) -> list:
    sets = list(shingle_sets(texts))
    return [[len(s) for s in sets], [set_name(s) if len(s) else None for s in sets],
            [band_keys(registers(s), width) if len(s) else [] for s in sets]]


def _shared_buckets(nodes: DataFrame, block: int) -> DataFrame:
    """Buckets with several nodes, as (bucket, left, right, node): each node goes to every
    pair of blocks that its own block is part of.  Of buckets with the same nodes one is kept."""
    rows = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.min("node").alias("a"), F.max("node").alias("b")).filter("a < b")
    members = rows.join(shared.select("bucket"), "bucket").distinct()
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("mark"))
    distinct = sizes.groupBy("n", "mark").agg(F.min("bucket").alias("bucket"))
    blocks = F.ceil(F.col("n") / block)
    return (members.join(distinct, "bucket")
            .withColumn("own", F.pmod(F.xxhash64("node"), blocks))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .select("bucket", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"), "node"))


def _links(docs: DataFrame, nodes: DataFrame, buckets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the nodes of each bucket as far as their full sets allow."""
    ids = nodes.groupBy("node").agg(F.min("doc_id").alias("_id")).join(buckets.select("node").distinct(), "node")
    texts = docs.select("doc_id", "text").join(ids.select("_id").distinct(), F.col("doc_id") == F.col("_id"), "left_semi")
    sets = map_texts(texts, lambda: _full_sets, "node long, shingles binary", keep=("doc_id",)).drop("row")
    keys = ["bucket", "left", "right"]
    together = buckets.join(sets, "node").repartition(*keys).sortWithinPartitions(*keys)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, shingles in _runs(batches, keys):
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in link_sets(nodes, shingles, percent)],
                                             names=["a", "b"])

    return together.select(*keys, "node", "shingles").mapInArrow(compare, "a long, b long").distinct()


def _full_sets(texts: pa.Array) -> list:
    sets = list(shingle_sets(texts))
    return [[set_name(s) if len(s) else None for s in sets], [s.tobytes() for s in sets]]


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """The nodes and sets of each run of rows with equal keys, also across batches."""
    last, nodes, sets = None, [], []
    for batch in batches:
        rows = zip(*(batch.column(k).to_pylist() for k in keys), strict=True)
        for key, node, shingles in zip(rows, batch.column("node").to_pylist(), batch.column("shingles"), strict=True):
            if key != last and nodes:
                yield nodes, sets
                nodes, sets = [], []
            last = key
            nodes.append(node)
            sets.append(np.frombuffer(shingles.as_buffer(), np.uint64).copy())
    if nodes:
        yield nodes, sets


# How often registers of unrelated sets agree: equal zeros (1/3) and equal mantissas (1/1024).
_CHANCE = 1 / 3072


def link_sets(nodes: list[int], sets: list[np.ndarray], percent: int) -> tuple[list[int], list[int]]:
    """A forest of links between the sets that overlap by at least ``percent`` of their union.

    Only sets whose registers suggest a similarity within five standard
    deviations of that are compared in full, and only while they are apart.
    """
    sketch = np.stack([registers(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    tree = np.arange(len(sets))
    share = percent / 100
    doubt = 5 * np.sqrt(share * (1 - share) / np.minimum(sizes, REGISTERS))
    owners = np.repeat(np.arange(len(sets)), sizes)
    every = np.concatenate(sets)
    order = np.argsort(every, kind="stable")
    every, owners = every[order], owners[order]
    links: tuple[list[int], list[int]] = ([], [])
    for i in range(len(sets) - 1):
        agree = (sketch[i + 1:] == sketch[i]).mean(axis=1)
        likely = (agree - _CHANCE) / (1 - _CHANCE) >= share - np.maximum(doubt[i], doubt[i + 1:])
        if not (likely & (tree[i + 1:] != tree[i])).any():
            continue
        first, last = np.searchsorted(every, sets[i]), np.searchsorted(every, sets[i], "right")
        lengths = last - first
        at = np.repeat(last - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
        common = np.bincount(owners[at], minlength=len(sets))[i + 1:]
        linked = likely & (100 * common >= percent * (sizes[i] + sizes[i + 1:] - common))
        for j in np.flatnonzero(linked) + i + 1:
            if tree[i] != tree[j]:
                tree[tree == tree[j]] = tree[i]
                links[0].append(nodes[i])
                links[1].append(nodes[j])
    return links
