"""Encoding texts into the pieces of a SentencePiece model, and back.

An Aho-Corasick automaton over all pieces reads a text once.  At each position
its output links list every piece that ends there, and each may improve the best
score so far (Viterbi); the best path back gives the pieces.
"""
from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caratflow.llm.text_maps import map_texts

MOST_CACHED = 600_000  # distinct words whose ids a task remembers
DECODED_TOKENS = 500_000  # tokens decoded at once, or one longer text


@dataclass
class PieceModel:
    """Pieces with their ids and scores; blanks stand as blanks.

    ``byte_ids`` are the ids of the 256 single bytes, into which characters
    without a piece of their own fall.
    """

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    unknown: float

    @cached_property
    def spellings(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids in a row, and where those of each id start; some ids have none."""
        known = ({i: piece.encode() for piece, (i, _) in self.pieces.items()}
                 | {i: bytes([b]) for b, i in enumerate(self.byte_ids)})
        spelt = [known.get(i, b"") for i in range(max(known) + 1)]
        return np.frombuffer(b"".join(spelt), np.uint8), np.cumsum([0, *map(len, spelt)])

    @cached_property
    def splits_at_blanks(self) -> bool:
        """Whether no piece has a blank after another character, so words can be encoded alone."""
        return not any(re.search("[^ ] ", piece) for piece in self.pieces)


def load_model(path: str) -> PieceModel:
    """Read a SentencePiece model with byte fallback and no text normalisation.

    Scores of a unigram model are used as they are.  Those of a BPE model are
    merge ranks and no probabilities; there the fewest pieces win, and among
    those the ones merged earliest.
    """
    from sentencepiece import sentencepiece_model_pb2
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    kinds = model.SentencePiece.Type
    by_rank = model.trainer_spec.model_type == model.trainer_spec.BPE
    byte_ids = [i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE]
    if len(byte_ids) != 256 or model.normalizer_spec.precompiled_charsmap or model.normalizer_spec.remove_extra_whitespaces:
        raise ValueError(f"{path}: only models with byte fallback that keep texts unchanged are supported")
    pieces = {p.piece.replace("▁", " "): (i, -float(2**24 + i) if by_rank else p.score)
              for i, p in enumerate(model.pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
    least = min(score for _, score in pieces.values())
    return PieceModel(pieces, byte_ids, least - 10)


class _Encoder(dict):
    """Ids of each word, as bytes of 32-bit numbers; computed when first asked for."""

    def __init__(self, model: PieceModel):
        super().__init__()
        self.model = model
        self.word = re.compile(" *[^ ]+| +" if model.splits_at_blanks else r"(?s:.+)")
        self.automaton = ahocorasick.Automaton()
        for piece, (i, score) in model.pieces.items():
            self.automaton.add_word(piece, (i, len(piece), score))
        self.automaton.make_automaton()
        self.characters = {piece for piece in model.pieces if len(piece) == 1}

    def __missing__(self, word: str) -> bytes:
        known = self.characters.issuperset(word)
        ids = array("i", self.best_known_path(word) if known else self.best_path(word)).tobytes()
        if len(self) >= MOST_CACHED:
            self.clear()
        if len(word) < 50:
            self[word] = ids
        return ids

    def best_known_path(self, word: str) -> list[int]:
        """The best path through a word whose characters are all pieces, so that every place can be reached."""
        best, back = [0.0] + [float("-inf")] * len(word), [(0, -1)] * (len(word) + 1)
        for last, (piece, length, score) in self.automaton.iter(word):
            end = last + 1
            if (total := best[end - length] + score) > best[end]:
                best[end] = total
                back[end] = length, piece
        ids, end = [], len(word)
        while end:
            length, piece = back[end]
            ids.append(piece)
            end -= length
        return ids[::-1]

    def best_path(self, word: str) -> list[int]:
        best, back = [0.0], [(0, -1)]
        matches = self.automaton.iter(word)
        match = next(matches, None)
        for end, char in enumerate(word):
            top, via = float("-inf"), (0, -1)
            while match and match[0] == end:
                piece, length, score = match[1]
                if (total := best[end + 1 - length] + score) > top:
                    top, via = total, (length, piece)
                match = next(matches, None)
            if char not in self.model.pieces and (total := best[end] + self.model.unknown) > top:
                top, via = total, (1, -1)
            best.append(top)
            back.append(via)
        ids, end = [], len(word)
        while end:
            length, piece = back[end]
            ids += [piece] if piece >= 0 else [self.model.byte_ids[b] for b in reversed(word[end - 1].encode())]
            end -= length
        return ids[::-1]

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.word.findall(" " + text))) if text else b""


def encode_texts(docs: DataFrame, model: PieceModel, keep: tuple[str, ...] = ("*",)) -> DataFrame:
    """Add ``token_ids`` of each whole text beside the struct ``row`` of kept columns.

    A blank is put before the text, as the model expects.  An empty text has no
    ids and a null text has null.
    """
    spread = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        encoder = _Encoder(spread.value)

        def look(texts: pa.Array) -> list:
            return [[None if t is None else np.frombuffer(encoder.encode(t), np.int32) for t in texts.to_pylist()]]

        return look

    return map_texts(docs, start, "token_ids array<int>", keep=keep)


def decode_tokens(tokens: DataFrame, model: PieceModel) -> DataFrame:
    """Turn ``token_ids`` back into ``text``, beside all other columns in the struct ``row``.

    Bytes that form no character become U+FFFD, and ids that stand for no text
    are skipped.
    """
    spread = tokens.sparkSession.sparkContext.broadcast(model)
    packed = tokens.select(F.struct("*").alias("row"), "token_ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, first = spread.value.spellings
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.list_value_length(batch.column("token_ids")), 0).to_numpy(zero_copy_only=False),
                             dtype=np.int64)
            start, before = 0, 0
            while start < len(ends):
                stop = max(start + 1, int(np.searchsorted(ends, before + DECODED_TOKENS, "right")))
                part = batch.slice(start, stop - start)
                texts = pa.array(_spell(part.column("token_ids"), letters, first), pa.string())
                yield pa.RecordBatch.from_arrays([part.column("row"), texts], names=["row", "text"])
                start, before = stop, int(ends[stop - 1])

    return packed.mapInArrow(decode, packed.select("row", F.lit(None).cast("string").alias("text")).schema)


def _spell(token_ids: pa.Array, letters: np.ndarray, first: np.ndarray) -> list[str | None]:
    """The text of each list of ids, without the blank that was put before it."""
    ids = pc.fill_null(token_ids.flatten(), -1).to_numpy(zero_copy_only=False)
    ids = np.where((ids >= 0) & (ids < len(first) - 1), ids, len(first) - 1)  # the last one, with no bytes, for unknown ids
    sizes = np.diff(first, append=first[-1])[ids]
    ends = np.cumsum(sizes)
    spelt = letters[np.repeat(first[ids] - ends + sizes, sizes) + np.arange(sizes.sum())].tobytes()
    counts = pc.fill_null(pc.list_value_length(token_ids), 0).to_numpy(zero_copy_only=False)
    cuts = np.append(0, ends)[np.append(0, np.cumsum(counts))].tolist()
    return [spelt[a:b].decode("utf-8", "replace")[1:] if known else None
            for a, b, known in zip(cuts, cuts[1:], token_ids.is_valid().to_pylist(), strict=False)]
