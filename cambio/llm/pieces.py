"""Encode texts to the pieces of a SentencePiece model, and decode them.

The encoder is a streaming Viterbi search.  For every position it keeps the
piece that ends there on the best path, with a pointer to where that piece
begins.  A piece may follow another only if merging the two would give them back,
which makes the best path exactly the segmentation of the model's merge rules.
A piece can only begin at one of the last positions, as many as the longest piece
has characters.  When the paths to all of these that are still open meet in one
position, the pieces before it are final: they are given out and forgotten.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambio.llm.common import Remembered, free_name

SPACE = "▁"
#: Latin letters, with accents and phonetic ones, as a range of a pattern.
LATIN = "A-Za-zÀ-ʯḀ-ỿ"
#: Words whose ids a worker remembers, in each of two generations.
REMEMBERED = 300_000
#: States of the search that a worker keeps.
REACHED = 200_000
NEVER = float("inf")


class Reached(dict):
    """A state of the search: each next character leads to the piece that ends with it and the next state.

    ``begins`` lists where a piece that is still open may begin, oldest first: the
    characters since, and the piece before (None where any piece may follow).
    States are made when first met, and texts that agree so far share them.
    """

    __slots__ = ("pieces", "begins")

    def __init__(self, pieces: Pieces, begins: tuple):
        super().__init__()
        self.pieces, self.begins = pieces, begins

    def __missing__(self, character: str) -> tuple[str, Reached]:
        self[character] = step = self.pieces.step(self.begins, character)
        return step


class Pieces:
    """The pieces of a merge-based model file with byte pieces for unknown characters."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        normal = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.id = {model.id_to_piece(i): i for i in normal}
        self.rank = {p: -model.get_score(i) for p, i in self.id.items()}
        self.byte = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.bytes_of = [b""] * model.vocab_size()
        for piece, i in self.id.items():
            self.bytes_of[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte):
            self.bytes_of[i] = bytes([b])
        self.window = 4 * max(map(len, self.id))
        #: What a longer piece begins with.
        self.starts = {p[:i] for p in self.id for i in range(1, len(p))}
        # No piece has a space after another character, so words can be remembered with the spaces before them;
        # without punctuation, unless a piece joins it to letters.
        mixed = re.compile(f"[{LATIN}][^{LATIN}]|[^{LATIN}{SPACE}][{LATIN}]")
        self.word = re.compile(" +[^ ]*" if any(map(mixed.search, self.id)) else f" *[{LATIN}]+| *[^ {LATIN}]+| +")
        self.start = Reached(self, (("", None),))
        self.reached = {self.start.begins: self.start}
        self.borders = Remembered(self._borders, REMEMBERED // 4)
        self.follows = Remembered(self._follows, REMEMBERED // 4)
        self.words = Remembered(lambda word: array("I", self.stream(word.replace(" ", SPACE))).tobytes(), REMEMBERED)

    def _borders(self, piece: str) -> tuple[list, list]:
        """The parts that begin and that end ``piece`` while it is merged from its
        characters, each with the rank of the merge that takes it up; none if the
        rules never give ``piece``."""
        parts, first, last = list(piece), [], []
        ranks = [self.rank.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while ranks:
            best = min(ranks)
            if best == NEVER:
                return [], []
            at = ranks.index(best)
            if at == 0:
                first.append((parts[0], best))
            if at == len(ranks) - 1:
                last.append((parts[-1], best))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = self.rank.get(parts[at - 1] + parts[at], NEVER)
            if at < len(ranks):
                ranks[at] = self.rank.get(parts[at] + parts[at + 1], NEVER)
        return [*first, (piece, NEVER)], [*last, (piece, NEVER)]

    def _follows(self, pair: tuple[str, str]) -> bool:
        """Whether merging the characters of both pieces, written together, gives them back:
        no merge across their border may come before those within them."""
        left, right = iter(self.borders[pair[0]][1]), iter(self.borders[pair[1]][0])
        (a, a_goes), (b, b_goes) = next(left, ("", 0)), next(right, ("", 0))
        while a and b:
            across = self.rank.get(a + b, NEVER)
            if across < a_goes and across <= b_goes:
                return False
            if a_goes == b_goes == NEVER:
                return True
            if a_goes <= b_goes:
                a, a_goes = next(left)
            else:
                b, b_goes = next(right)
        return False

    def step(self, begins: tuple, character: str) -> tuple[str, Reached]:
        """The piece that ends with ``character`` on the best path, and what is reached with it."""
        last, still_open = "", []
        for since, before in begins:
            piece = since + character
            if not last and (piece in self.id or not since) and (before is None or self.follows[before, piece]):
                last = piece
            if piece in self.starts:
                still_open.append((piece, before))
        # If no piece reaches over this position, what came before does not matter.
        key = (*still_open, ("", last)) if still_open else self.start.begins
        if key not in self.reached:
            if len(self.reached) >= REACHED:
                for reached in self.reached.values():
                    reached.clear()
                self.reached = {self.start.begins: self.start}
            self.reached[key] = Reached(self, key)
        return last, self.reached[key]

    def stream(self, text: str) -> Iterator[int]:
        """Ids of ``text`` (spaces already replaced), given out as soon as they are final."""
        ends: list[str] = []  # for each position that is not final, the piece that ends there
        reached, full = self.start, self.window
        for character in text:
            last, reached = reached[character]
            ends.append(last)
            if len(ends) >= full:
                paths = {len(ends) - len(since) for since, _ in reached.begins}
                while len(paths) > 1:
                    latest = max(paths)
                    paths.remove(latest)
                    paths.add(latest - len(ends[latest - 1]))
                met = paths.pop()
                yield from self._ids(ends[:met])
                del ends[:met]
                full = max(self.window, 2 * len(ends))
        yield from self._ids(ends)

    def _ids(self, ends: list[str]) -> list[int]:
        """Ids on the path to the last of ``ends``."""
        path, at = [], len(ends)
        while at:
            piece = ends[at - 1]
            at -= len(piece)
            if piece in self.id:
                path.append(self.id[piece])
            else:
                path += [self.byte[b] for b in reversed(piece.encode())]
        return path[::-1]

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of ``text``; none for a null or empty one."""
        words = self.word.findall(" " + text.replace(SPACE, " ")) if text else ()
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` stand for; control and unknown ids stand for nothing."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@lru_cache(1)
def load(path: str) -> Pieces:
    """The pieces of a model file, kept by each worker."""
    return Pieces(path)


def encode(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with the ids of each whole ``text`` in a new column ``piece_ids``.

    ``path`` names the model file, at the same place on every machine.  Null and
    empty texts have no ids.  A column ``piece_ids`` that ``docs`` has already
    stays, and the new one gets an underscore.
    """

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        pieces = load(path)
        found = [pieces.encode(t) for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*found, np.empty(0, np.uint32)]).astype(np.int32)))

    return docs.withColumn(free_name(docs, "piece_ids"), ids("text"))


def decode(encoded: DataFrame, path: str, column: str = "piece_ids") -> DataFrame:
    """``encoded`` with the text of the ids in ``column`` in a new column ``decoded``; null ids give an empty text."""

    @F.arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        pieces = load(path)
        return pa.array([pieces.decode(ids.values.to_numpy()) if ids.is_valid else "" for ids in lists], pa.string())

    return encoded.withColumn(free_name(encoded, "decoded"), text(column))
