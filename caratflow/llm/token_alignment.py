"""Aligning the tokens of two tokenizers on the same texts.

Both tokenizers read every text in full.  Where a character meets a blank and a word after
it, tokens of both end, and none reaches over.  The alignment between two such places depends
on that part of the text alone, so it is worked out once for each distinct part.

Two tokens are linked where their bytes overlap.  How often a pair of ids is linked in
the whole corpus tells how well the ids translate into each other.
"""
from __future__ import annotations

import json
import re
from array import array
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caratflow.llm.text_maps import map_texts, pieces_of
from caratflow.session import new_run_dir

MOST_CACHED = 500_000  # distinct words that a task remembers
MOST_CHARACTERS = 20_000_000  # of all words that a task remembers
PAIR_BASE = 1 << 31  # a pair of ids as one number: first id times this plus the second
SPREAD_PAIRS = 1 << 20  # pairs whose counts every task holds; the others are joined

# The GPT-2 way to split text before byte-pair merges.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Parts that both tokenizers encode alike alone and in their text: they start at a blank between
# a character other than a blank and one that is no white space.
_WORD = re.compile(r" *[^ ]+(?: (?!\S) *[^ ]*)*| +")


def byte_level_vocabulary(path: str) -> dict[bytes, int]:
    """Tokens of a byte-level BPE file (JSON) as bytes, with their ids.  Special tokens are left out."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    special = {token["content"] for token in stored["added_tokens"]}
    # Bytes that print stand for themselves, the others for the characters from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*shown}))}
    return {bytes(byte_of[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}


@dataclass
class TokenizerPair:
    """A byte-level BPE file (JSON) whose ids follow its merges, and a SentencePiece model with byte fallback."""

    byte_level: str
    pieces: str

    @cached_property
    def first(self):
        import tiktoken
        return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_SPLIT, special_tokens={},
                                 mergeable_ranks=byte_level_vocabulary(self.byte_level))

    @cached_property
    def second(self):
        import sentencepiece
        return sentencepiece.SentencePieceProcessor(model_file=self.pieces)

    @cached_property
    def bytes_of(self) -> tuple[list[bytes], list[bytes]]:
        """The bytes that each id of the two vocabularies stands for."""
        first = {i: token for token, i in byte_level_vocabulary(self.byte_level).items()}
        model = self.second
        return ([first.get(i, b"") for i in range(max(first) + 1)],
                [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
                 for i, p in enumerate(map(model.id_to_piece, range(model.get_piece_size())))])


def encode_words(words: Sequence[str], pair: TokenizerPair) -> list[tuple[bytes, bytes] | None]:
    """Token ids of each word in both vocabularies, as bytes of 32-bit numbers; None if pieces spell another text.

    Byte-level tokens always spell their text."""
    encode, piece = pair.first.encode_ordinary, pair.bytes_of[1].__getitem__
    pieces = pair.second.encode([word[1:] for word in words], num_threads=1)  # the model adds the first blank
    return [(array("i", encode(word)).tobytes(), array("i", ids).tobytes()) if b"".join(map(piece, ids)) == word.encode() else None
            for word, ids in zip(words, pieces, strict=True)]


class _Aligner:
    """Aligns the tokens of many words at a time."""

    def __init__(self, pair: TokenizerPair):
        self.pair = pair
        self.lengths = [np.array([len(token) for token in tokens]) for tokens in pair.bytes_of]
        self.written = [f"{i}{mark}" for i in range(max(map(len, pair.bytes_of))) for mark in ",|;"]
        self.written_lengths = np.array([len(text) for text in self.written])

    def tokens(self, texts: Sequence[str | None]) -> list[tuple[np.ndarray, np.ndarray] | None]:
        """The ids of whole texts in both vocabularies, or None where there are none that spell the text."""
        found = []
        for text in texts:
            ids = encode_words(_WORD.findall(" " + text), self.pair) if text else [None]
            found.append(None if None in ids else tuple(np.frombuffer(b"".join(side), np.int32) for side in zip(*ids, strict=True)))
        return found

    def align(self, words: Sequence[tuple[bytes, bytes]]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Align words, given by their ids, laid end to end.

        Returns the groups of each word as text, their number, the number of its links, and the
        linked pairs of ids of all words in a row.  A group ends where tokens of both sides end.
        Between two neighbouring ends of any tokens lies one link.
        """
        a, b = (np.frombuffer(b"".join(side), np.int32) for side in zip(*words, strict=True))
        a_until, b_until = (np.cumsum([len(side) // 4 for side in sides]) for sides in zip(*words, strict=True))
        a_ends, b_ends = self.lengths[0][a].cumsum(), self.lengths[1][b].cumsum()
        word_ends = a_ends[a_until - 1]
        ends = np.union1d(a_ends, b_ends)
        links = a[np.searchsorted(a_ends, ends)].astype(np.int64) * PAIR_BASE + b[np.searchsorted(b_ends, ends)]
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        n_groups, n_links = (np.diff(np.searchsorted(x, word_ends) + 1, prepend=0) for x in (cuts, ends))

        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        tokens = np.empty(len(a) + len(b), np.int64)  # in the order they are written, each with the mark behind it
        tokens[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = 3 * a + (cuts[a_group] == a_ends)
        tokens[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = 3 * b + 2 * (cuts[b_group] == b_ends)
        text = "".join(map(self.written.__getitem__, tokens.tolist()))
        until = self.written_lengths[tokens].cumsum()[a_until + b_until - 1].tolist()
        return [text[p:q - 1] for p, q in zip([0, *until], until, strict=False)], n_groups, n_links, links


def count_links(docs: DataFrame, pair: TokenizerPair) -> DataFrame:
    """How often each pair of ids is linked in all texts: (pair, n).

    Words are counted first, so that each distinct one is aligned once.  Pieces write a blank
    as U+2581; texts that hold this mark themselves are not spelt by them and do not count.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[str] = Counter()
        for batch in batches:
            for piece in pieces_of(batch):
                for text in piece.column("text").to_pylist():
                    words.update(_WORD.findall(" " + text))
                if len(words) > MOST_CACHED:
                    yield _table(words)
                    words.clear()
        yield _table(words)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(pair)
        for batch in batches:
            ids = encode_words(batch.column("word").to_pylist(), pair)
            spelt = [k for k, word in enumerate(ids) if word]
            if spelt:
                *_, n_links, links = aligner.align([ids[k] for k in spelt])
                pairs, at = np.unique(links, return_inverse=True)
                counts = np.zeros(len(pairs), np.int64)
                np.add.at(counts, at, np.repeat(batch.column("n").to_numpy()[spelt], n_links))
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "n"])

    total = F.sum("n").alias("n")
    texts = docs.select(F.col("text").cast("string").alias("text")).filter("text <> '' and not contains(text, '\u2581')")
    words = texts.mapInArrow(count_words, "word string, n long").groupBy("word").agg(total)
    return words.mapInArrow(align, "pair long, n long").groupBy("pair").agg(total)


def _table(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])


def align_tokens(docs: DataFrame, pair: TokenizerPair, keep: tuple[str, ...] = ("*",), hashed: bool = False) -> DataFrame:
    """Align both tokenizations of each text.

    Returns the kept columns as the struct ``row`` and beside it

    * n_a, n_b: number of tokens; n_groups: of groups; n_links: of linked tokens
    * n_best: links whose pair of ids no other pair with the same second id exceeds in the corpus
    * count_sum: over all links, how often their pair is linked in the corpus
    * groups: ``a1,a2|b1;a3|b2,b3``, the ids of each group; only its SHA-256 if ``hashed``

    The texts are read with a blank in front.  A null or empty text has no tokens, and
    neither has one that the tokens of a vocabulary do not spell: zeros, and empty groups.

    Counts of the ``SPREAD_PAIRS`` most frequent pairs are held by every task.  What a
    document has beyond them is joined with the stored counts.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "aligned-tokens")
    count_links(docs, pair).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts").withColumn("b", F.col("pair") % PAIR_BASE)
    counts = counts.join(counts.groupBy("b").agg(F.max("n").alias("most")), "b").select(
        "pair", "n", (F.col("n") == F.col("most")).alias("best"))
    spread = spark.sparkContext.broadcast(_most_frequent(counts))

    (map_texts(docs.select(F.monotonically_increasing_id().alias("number"), F.struct(*keep).alias("kept"), "text"),
               lambda: _Rater(pair, *spread.value, hashed).rate,
               "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string, rare array<long>",
               keep=("number", "kept")).write.parquet(f"{folder}/documents"))
    found = spark.read.parquet(f"{folder}/documents").withColumn("number", F.col("row.number"))
    rare = (found.select("number", F.explode("rare").alias("pair")).groupBy("number", "pair").agg(F.count(F.lit(1)).alias("times"))
            .join(counts, "pair").groupBy("number")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
                 F.sum(F.col("times") * F.col("n")).alias("more_sum")))
    return found.join(rare, "number", "left").select(
        F.col("row.kept").alias("row"), "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"), "groups")


def _most_frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to SPREAD_PAIRS pairs in order, with their counts and whether they are the best of their second id."""
    digits = F.floor(F.log2("n") * 8)  # the counts in steps of a twelfth, a few hundred at most
    held, least = 0, None
    for step, pairs in sorted(map(tuple, counts.groupBy(digits).agg(F.count(F.lit(1))).collect()), reverse=True):
        held += pairs
        if held > SPREAD_PAIRS:
            break
        least = step
    table = counts.filter(digits >= least if least is not None else F.lit(False)).toArrow().sort_by("pair")
    return tuple(table.column(c).to_numpy() for c in ("pair", "n", "best"))


class _Rater:
    """Rates texts by the counts of the links in their words."""

    def __init__(self, pair: TokenizerPair, pairs: np.ndarray, counts: np.ndarray, best: np.ndarray, hashed: bool):
        self.aligner = _Aligner(pair)
        self.pairs, self.counts, self.best, self.hashed = pairs, counts, best, hashed
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.characters = 0
        self.groups: list[str] = []
        # Of each word: whether it is spelt otherwise, tokens of both sides, groups, links, best links, sum of counts.
        self.rated = np.zeros((0, 7), np.int64)
        self.unknown: dict[int, list[int]] = {}  # links of a word whose pairs are not at hand

    def rate_new(self, words: list[str]) -> None:
        """Encode, align and rate words that were not seen before."""
        first = len(self.groups)
        self.places.update(zip(words, range(first, first + len(words)), strict=True))
        self.characters += sum(map(len, words))
        groups, rated = [""] * len(words), np.zeros((len(words), 7), np.int64)
        ids = encode_words(words, self.aligner.pair)
        spelt = [k for k, sides in enumerate(ids) if sides]
        rated[:, 0] = 1
        if spelt:
            sides = [ids[k] for k in spelt]
            texts, n_groups, n_links, links = self.aligner.align(sides)
            for k, text in zip(spelt, texts, strict=True):
                groups[k] = text
            at = np.searchsorted(self.pairs, links)
            known = at < len(self.pairs)
            known[known] = self.pairs[at[known]] == links[known]
            until = n_links.cumsum()
            sums = []
            for figures in (self.best, self.counts):
                of_links = np.zeros(len(links), np.int64)
                of_links[known] = figures[at[known]]
                sums.append(np.add.reduceat(of_links, until - n_links))
            n_a, n_b = ([len(side) // 4 for side in same] for same in zip(*sides, strict=True))
            rated[spelt] = np.column_stack([np.zeros_like(n_links), n_a, n_b, n_groups, n_links, *sums])
            rare = np.flatnonzero(~known)
            for word, link in zip(np.searchsorted(until, rare, "right").tolist(), links[rare].tolist(), strict=True):
                self.unknown.setdefault(first + spelt[word], []).append(link)
        self.groups.extend(groups)
        self.rated = np.concatenate([self.rated, rated])

    def rate(self, texts: pa.Array) -> list:
        from hashlib import sha256
        if len(self.groups) > MOST_CACHED or self.characters > MOST_CHARACTERS:
            self.forget()
        split = [_WORD.findall(" " + text) if text else [] for text in texts.to_pylist()]
        self.rate_new(list(set(chain.from_iterable(split)) - self.places.keys()))
        totals, groups, rare = np.zeros((len(split), 7), np.int64), [], []
        for row, words in enumerate(split):
            places = list(map(self.places.__getitem__, words))
            total = self.rated[places].sum(0) if places else totals[row]
            if total[0]:  # a word that the pieces spell otherwise
                places = []
            else:
                totals[row] = total
            text = ";".join(map(self.groups.__getitem__, places))
            groups.append(sha256(text.encode()).hexdigest() if text and self.hashed else text)
            rare.append([p for w in places if w in self.unknown for p in self.unknown[w]] if self.unknown else [])
        return [*totals.T[1:], groups, rare]
