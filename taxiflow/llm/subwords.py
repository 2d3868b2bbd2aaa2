"""SentencePiece ids by a streaming Viterbi search, and back to the exact text.

The best-scoring split of a text into vocabulary pieces is searched left to right. Only the
stretch since the last settled boundary is held: as soon as all paths that are still open pass
through one boundary, everything before it is final and its ids are committed. Where no piece
spans a boundary between words this happens at every word, so the ids of a word are remembered.

A vocabulary of merges has ranks for scores; they are read as the log-probabilities of a
rank-frequency law. Characters without a piece become the pieces of their bytes, so every text
is restored exactly, with its white space. Null texts have no ids.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from taxiflow.llm.text_arrays import map_texts

SPACE = "▁"
#: Words remembered by a task; at about 200 bytes each.
REMEMBERED = 500_000
#: Spaces and what follows them, Latin letters apart from all other characters.
LATIN = "A-Za-z\u00c0-\u024f"
WORDS = f" *[{LATIN}]+| *[^ {LATIN}]+| +"
SPANNING = re.compile(f"[^ ] |[{LATIN}][^ {LATIN}]|[^ {LATIN}][{LATIN}]")
NEVER = -math.inf
SHORT = (1, 2)


@dataclass(frozen=True)
class Vocabulary:
    """``pieces`` maps a piece, with plain spaces, to its id and score; ``data`` holds the bytes of each id."""

    pieces: dict[str, tuple[int, float]]
    bytes_ids: tuple[int, ...]
    data: tuple[bytes, ...]


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Read a SentencePiece model; by default the one in the folder that ``TOKENIZER_DIR`` names."""
    from sentencepiece import SentencePieceProcessor

    sp = SentencePieceProcessor(model_file=model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    scores = [sp.get_score(i) for i in range(len(sp))]
    ranked = all(s == int(s) for s in scores)
    pieces, byte_ids, data = {}, [0] * 256, []
    for i, score in enumerate(scores):
        piece = sp.id_to_piece(i)
        if sp.is_byte(i):
            value = int(piece[3:-1], 16)
            byte_ids[value] = i
            data.append(bytes([value]))
        elif sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i):
            data.append(b"")
        else:
            piece = piece.replace(SPACE, " ")
            pieces[piece] = i, -math.log(2 - score) - math.log(math.log(len(sp))) if ranked else score
            data.append(piece.encode())
    return Vocabulary(pieces, tuple(byte_ids), tuple(data))


class Encoder:
    """Encodes texts with one vocabulary, remembering the ids of words."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.longest = max(map(len, vocabulary.pieces), default=1)
        #: The lengths of the pieces from three characters on, by their first three.
        self.lengths: dict[str, list[int]] = {}
        for n in sorted({len(p) for p in vocabulary.pieces if len(p) > 2}):
            for start in {p[:3] for p in vocabulary.pieces if len(p) == n}:
                self.lengths.setdefault(start, [1, 2]).append(n)
        self.unknown = min((s for _, s in vocabulary.pieces.values()), default=0.0) - 10
        # Words can be searched alone if no piece spans a boundary between them.
        apart = not any(SPANNING.search(p) for p in vocabulary.pieces)
        self.words = re.compile(WORDS if apart else "(?s:.+)").findall
        self.known: dict[str, tuple[int, ...]] = {}

    def search(self, text: str) -> list[int]:
        """The ids of the best path, committed whenever all open paths share a boundary.

        For each boundary since the last settled one, ``start``, there is the score of the best
        path to it, the boundary before it on that path and the piece between them.
        """
        get, lengths, n, unknown = self.vocabulary.pieces.get, self.lengths.get, len(text), (-1, self.unknown)
        out: list[int] = []
        start, reach, room = 0, 0, 4 * self.longest
        size = min(n, 2 * room + self.longest) + 1
        scores, before, pieces = [NEVER] * size, [0] * size, [-1] * size
        scores[0] = 0.0
        for i in range(n):
            at = i - start
            if at > room and (reach == i or at >= 2 * room):
                to = i if reach == i else self._shared(before, scores, start, i, reach)
                self._commit(before, pieces, text, start, to, out)
                start, at, cut = to, i - to, to - start
                room = max(room, at)
                more = 2 * room + self.longest + 1 - (len(scores) - cut)
                scores, before, pieces = scores[cut:] + [NEVER] * more, before[cut:] + [0] * more, pieces[cut:] + [-1] * more
            score = scores[at]
            for length in lengths(text[i : i + 3], SHORT):
                found = get(text[i : i + length])
                if found is None:
                    if length > 1:
                        continue
                    found = unknown
                k = at + length
                if i + length > reach:
                    if i + length > n:
                        break
                    reach = i + length
                new = score + found[1]
                if new > scores[k]:
                    scores[k] = new
                    before[k] = i
                    pieces[k] = found[0]
        self._commit(before, pieces, text, start, n, out)
        return out

    @staticmethod
    def _shared(before: list, scores: list, start: int, i: int, reach: int) -> int:
        """The last boundary that the paths to all open ends have in common."""
        ends = {k for k in range(i, reach + 1) if scores[k - start] > NEVER}
        while len(ends) > 1:
            last = max(ends)
            ends.remove(last)
            ends.add(before[last - start] if last > start else start)
        return max(ends.pop(), start)

    def _commit(self, before: list, pieces: list, text: str, start: int, end: int, out: list[int]) -> None:
        """Append the ids of the best path between two settled boundaries."""
        path = []
        while end > start:
            k = end - start
            if pieces[k] >= 0:
                path.append(pieces[k])
            else:
                path.extend([self.vocabulary.bytes_ids[x] for x in reversed(text[before[k] : end].encode())])
            end = before[k]
        path.reverse()
        out += path

    def encode(self, text: str) -> list[int]:
        out: list[int] = []
        known = self.known
        for word in self.words(" " + text):
            ids = known.get(word)
            if ids is None:
                ids = self.search(word)
                if len(word) < 40:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[word] = tuple(ids)
            out.extend(ids)
        return out


def decode(ids: list[int], vocabulary: Vocabulary) -> str:
    """The text of ids; the space that encoding puts in front is taken off.

    Ids cut out of a longer list may start or end inside a character, which then reads as U+FFFD.
    """
    return b"".join([vocabulary.data[i] for i in ids]).removeprefix(b" ").decode(errors="replace")


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Add the ``ids`` of each text and whether they give it back (``restored``)."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def make():
        encoder = Encoder(shared.value)

        def run(column: pa.Array) -> list:
            texts = column.to_pylist()
            ids = [None if t is None else encoder.encode(t) for t in texts]
            return [ids, [None if t is None else decode(i, shared.value) == t for t, i in zip(texts, ids, strict=True)]]

        return run

    return map_texts(docs, text, [StructField("ids", ArrayType(IntegerType())), StructField("restored", BooleanType())], make)


def decode_ids(docs: DataFrame, vocabulary: Vocabulary, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of each list of ids; null where the ids are null."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    names = [c for c in docs.columns if c != "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if x is None else decode(x, shared.value) for x in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.select(names).columns, pa.array(texts, pa.string())], names=[*names, "decoded"])

    return docs.mapInArrow(run, StructType([docs.schema[n] for n in names] + [StructField("decoded", StringType())]))
