"""Encoding texts as SentencePiece ids and decoding them.

An Aho-Corasick automaton finds every piece that ends at a position; one pass
over those matches gives the segmentation with the highest total score.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf

SPACE = "▁"
#: Stands for a space mark that is itself part of a text; no text can hold it.
_LITERAL = "\udc81"
#: Score of a character without a piece: below any sum of piece scores in a word.
MISSING = -1e12
#: Segmented words that a task remembers.
REMEMBERED = 1 << 18


class _Segmented(dict):
    """Ids by word, without the space mark before it; segments what it does not know."""

    def __init__(self, segment: Callable[[str], tuple[int, ...]]):
        self.segment = segment

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self.segment(SPACE + word)
        if len(word) < 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids


@dataclass
class PieceModel:
    """The pieces of a SentencePiece model: text, score and id, and the ids of the 256 byte pieces."""

    pieces: list[tuple[str, float, int]]
    bytes_: list[int]
    _automaton: object = field(default=None, repr=False)
    _letters: frozenset[str] = field(default=frozenset(), repr=False)

    def __post_init__(self) -> None:
        self._known = _Segmented(self.segment)

    @classmethod
    def load(cls, path: str) -> PieceModel:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces, bytes_ = [], [0] * 256
        for i in range(model.get_piece_size()):
            text = model.id_to_piece(i)
            if model.is_byte(i):
                bytes_[int(text[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                if SPACE in text.lstrip(SPACE):
                    raise ValueError(f"piece {text!r} spans two words")
                pieces.append((text, model.get_score(i), i))
        return cls(pieces, bytes_)

    def __getstate__(self) -> dict:
        return {"pieces": self.pieces, "bytes_": self.bytes_}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    def _build(self) -> None:
        automaton = ahocorasick.Automaton()
        for text, score, i in self.pieces:
            automaton.add_word(text, (len(text), score, i))
        automaton.make_automaton()
        self._automaton, self._letters = automaton, frozenset(text for text, _, _ in self.pieces if len(text) == 1)

    def segment(self, word: str) -> tuple[int, ...]:
        """Ids of the best segmentation; a character without a piece becomes its UTF-8 bytes.

        The automaton reports the pieces ending at each position, longest
        first; of equal scores the first wins.
        """
        if self._automaton is None:
            self._build()
        size = len(word)
        best, back = [0.0] + [-math.inf] * size, [None] * size
        done = size if self._letters.issuperset(word) else 0
        for end, piece in self._automaton.iter(word):
            while done < end:  # a character that no piece covers
                done += 1
                if best[done] == -math.inf:
                    best[done] = best[done - 1] + MISSING
            total = best[end + 1 - piece[0]] + piece[1]
            if total > best[end + 1]:
                best[end + 1], back[end] = total, piece
        out, at = [], size
        while at:
            piece = back[at - 1]
            if piece is None:
                char = word[at - 1].replace(_LITERAL, SPACE)
                out.extend(self.bytes_[b] for b in reversed(char.encode("utf-8", "surrogatepass")))
                at -= 1
            else:
                out.append(piece[2])
                at -= piece[0]
        return tuple(reversed(out))

    def encode(self, text: str) -> array:
        """Ids of a whole text.  No piece spans two words, so words are segmented one by one."""
        if not text:
            return array("i")
        if SPACE in text:
            text = text.replace(SPACE, _LITERAL)
        words = text.split(" ")
        if "" in words:  # further spaces belong to the word after them
            words = [w[1:] for w in re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE))]
        return array("i", chain.from_iterable(map(self._known.__getitem__, words)))

    def surfaces(self) -> list[bytes]:
        """The bytes that each id stands for."""
        out = [b""] * (max([*self.bytes_, *(i for _, _, i in self.pieces)]) + 1)
        for text, _, i in self.pieces:
            out[i] = text.replace(SPACE, " ").encode()
        for value, i in enumerate(self.bytes_):
            out[i] = bytes([value])
        return out


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``doc_id, ids, n_ids`` for every row; null and empty texts have no ids."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                ids, ends = array("i"), [0]
                for text in part.column("text").to_pylist():
                    ids.extend(model.encode(text or ""))
                    ends.append(len(ids))
                values = pa.array(np.frombuffer(ids, np.int32) if ids else np.empty(0, np.int32))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
                sizes = pa.array(np.diff(ends), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, sizes], ["doc_id", "ids", "n_ids"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(encode, "doc_id long, ids array<int>, n_ids long")


def decoded(ids: str | Column, model: PieceModel) -> Column:
    """The text behind a column of ids; null for null.  Exactly what ``encode_pieces`` was given."""
    surfaces = model.surfaces()

    @arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        out = []
        for row in column:
            values = row.values
            if values is None:
                out.append(None)
                continue
            data = b"".join(map(surfaces.__getitem__, values.to_numpy(zero_copy_only=False).tolist()))
            out.append(data[1:].decode("utf-8", "replace"))
        return pa.array(out, pa.string())

    return decode(ids)
