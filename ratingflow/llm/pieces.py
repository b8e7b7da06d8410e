"""SentencePiece encoding and decoding with a streaming Viterbi search.

The encoding of a text is the sequence of vocabulary pieces with the highest total score. The search reads
the text once and keeps only the last few places, as many as the longest piece has characters. Whenever the
best paths to all of them run through one common place, the pieces before that place are final and handed
on. Memory so depends on the vocabulary and not on the text, apart from the ids themselves.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from .tables import map_column

SPACE = "▁"  # stands for a space in pieces
#: Words whose ids a task keeps, and their longest length in characters.
KEPT_WORDS, KEPT_LENGTH = 300_000, 40
NEVER = float("-inf")
#: Zipf's law with Mandelbrot's shift: a piece's share falls with its place plus this.
ZIPF_START = 100
LETTER_RUNS = regex.compile(f"{SPACE}*\\p{{L}}+|{SPACE}*[^\\p{{L}}{SPACE}]+|{SPACE}+")
SPACED_WORDS = regex.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class _KnownWords(dict):
    """The ids of words as bytes. A new word is searched when it is first asked for."""

    def __init__(self, coder: PieceCoder):
        self.coder = coder

    def __missing__(self, word: str) -> bytes:
        if len(word) > KEPT_LENGTH:
            return b"".join(array("i", part).tobytes() for part in self.coder.search(word))
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = ids = array("i", self.coder.search_word(word)).tobytes()
        return ids


class PieceCoder:
    """Encoder and decoder for one vocabulary file.

    A character without a piece is written as the pieces of its UTF-8 bytes, and so is U+2581 itself. So every
    text is decoded exactly.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.byte_ids = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        normal = [i for i in ids
                  if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        if len(self.byte_ids) < 256:
            raise ValueError("the vocabulary has no pieces for single bytes, so it cannot hold every text")
        score = self._log_probabilities([model.get_score(i) for i in normal])
        scores = {model.id_to_piece(i): (x, i) for i, x in zip(normal, score)}
        self.longest = max(map(len, scores))
        self.unknown_score = min(score for score, _ in scores.values()) - 10
        # beginnings of pieces are held as well: where one is missing, no longer piece fits
        self.pieces = {piece[:i]: (NEVER, -1) for piece in scores for i in range(1, len(piece))} | scores
        self.bytes_of = [b""] * len(ids)
        for i in normal:
            self.bytes_of[i] = model.id_to_piece(i).replace(SPACE, " ").encode()
        for byte, i in self.byte_ids.items():
            self.bytes_of[i] = bytes([byte])
        # where no piece crosses a limit of these patterns, the best path to it is final there
        self.segments = next((p for p in (LETTER_RUNS, SPACED_WORDS)
                              if all(len(p.findall(x)) == 1 for x in scores)), None)
        self.known = _KnownWords(self)

    @staticmethod
    def _log_probabilities(scores: list[float]) -> list[float]:
        """The scores of a unigram vocabulary as they are; those of a BPE file made from its merge order.

        Such a file scores its pieces with whole numbers that fall in the order in which they were merged. That is
        about the order of their frequency, so a piece gets the share that Zipf's law gives to its place.
        """
        if any(x % 1 for x in scores):
            return scores
        place = {x: ZIPF_START + i for i, x in enumerate(sorted(set(scores), reverse=True))}
        total = sum(1 / place[x] for x in scores)
        return [-math.log(place[x] * total) for x in scores]

    def search(self, text: str) -> Iterator[list[int]]:
        """Ids of the best path through ``text``, in parts, each as soon as it is final.

        Of equally good paths, that with the longer last piece wins at every place.
        """
        pieces, width, unknown = self.pieces, self.longest, self.unknown_score
        final = 0
        # of each place from ``final`` on: the best score, where its last piece begins, that piece's id (-1: bytes)
        best, begins, ids = [0.0] + [NEVER] * width, [0] * (width + 1), [-1] * (width + 1)

        def path(end: int) -> list[int]:
            parts = []
            while end > final:
                piece, start = ids[end - final], begins[end - final]
                parts.append([piece] if piece >= 0 else [self.byte_ids[b] for b in text[start:end].encode()])
                end = start
            return [i for part in reversed(parts) for i in part]

        for at in range(len(text)):
            place = at - final
            here = best[place]
            if pieces.get(text[at], (NEVER,))[0] == NEVER and here + unknown > best[place + 1]:
                best[place + 1], begins[place + 1], ids[place + 1] = here + unknown, at, -1
            for end in range(at + 1, min(at + width, len(text)) + 1):
                found = pieces.get(text[at:end])
                if found is None:
                    break
                if here + found[0] > best[end - final]:
                    best[end - final], begins[end - final], ids[end - final] = here + found[0], at, found[1]
            best.append(NEVER)
            begins.append(0)
            ids.append(-1)
            if place >= 2 * width:
                # every path that goes on passes one of the places that are open now
                places = {end for end in range(at + 1, at + width + 1)
                          if end <= len(text) and best[end - final] > NEVER}
                while len(places) > 1:
                    latest = max(places)
                    places.remove(latest)
                    places.add(max(begins[latest - final], final))
                meeting = places.pop()
                if meeting > final:
                    yield path(meeting)
                    best, begins, ids = best[meeting - final:], begins[meeting - final:], ids[meeting - final:]
                    final = meeting
        yield path(len(text))

    def search_word(self, word: str) -> list[int]:
        """What ``search`` finds, for a word so short that nothing has to be handed on before its end."""
        look_up, unknown, size = self.pieces.get, self.unknown_score, len(word)
        best, begins, ids = [0.0] + [NEVER] * size, [0] * (size + 1), [-1] * (size + 1)
        for at in range(size):
            here, end = best[at], at + 1
            found = look_up(word[at])
            score, piece = found if found and found[1] >= 0 else (unknown, -1)
            if here + score > best[end]:
                best[end], begins[end], ids[end] = here + score, at, piece
            while found and end < size:
                end += 1
                found = look_up(word[at:end])
                if found and here + found[0] > best[end]:
                    best[end], begins[end], ids[end] = here + found[0], at, found[1]
        out, end = [], size
        while end:
            at = begins[end]
            out += [ids[end]] if ids[end] >= 0 else [self.byte_ids[b]
                                                     for b in reversed(word[at:end].encode())]
            end = at
        return out[::-1]

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; none for a null or empty one."""
        if not text:
            return np.empty(0, dtype=np.int32)
        if SPACE in text:  # the character itself is no space: cut it out and write its bytes
            own = [self.byte_ids[b] for b in SPACE.encode()]
            parts = text.split(SPACE)
            out = [self._ids(SPACE + parts[0].replace(" ", SPACE))]
            for part in parts[1:]:
                out += [np.array(own, dtype=np.int32).tobytes(), self._ids(part.replace(" ", SPACE))]
            return np.frombuffer(b"".join(out), dtype=np.int32)
        return np.frombuffer(self._ids(SPACE + text.replace(" ", SPACE)), dtype=np.int32)

    def _ids(self, text: str) -> bytes:
        if self.segments is None:
            return b"".join(np.array(part, dtype=np.int32).tobytes() for part in self.search(text))
        return b"".join(map(self.known.__getitem__, self.segments.findall(text)))

    def decode(self, ids) -> str:
        """The text of ``ids``. Ids that don't come from ``encode`` may give bytes that are no text; they become U+FFFD."""
        text = b"".join(map(self.bytes_of.__getitem__, ids.tolist() if isinstance(ids, np.ndarray) else ids))
        return text[text[:1] == b" ":].decode(errors="replace")


_coders: dict[str, PieceCoder] = {}


def _shipped(docs: DataFrame, model_file: str) -> str:
    """Give every executor the vocabulary file; returns the name that it has there."""
    docs.sparkSession.sparkContext.addFile(model_file)
    return model_file.rpartition("/")[2]


def _coder(name: str) -> PieceCoder:
    if name not in _coders:
        _coders[name] = PieceCoder(SparkFiles.get(name))
    return _coders[name]


def encode_texts(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Every row of ``docs`` with its text replaced by ``ids`` and ``decodes`` (the ids give the same text again).

    A null text has null ids and decodes, an empty one no ids. Equal texts get equal ids. Columns of ``docs`` named
    like those added are replaced.
    """
    name = _shipped(docs, model_file)

    def work(texts: pa.Array) -> list[pa.Array]:
        coder, ids, same = _coder(name), [], []
        for value in texts.to_pylist():
            ids.append(None if value is None else coder.encode(value))
            same.append(None if value is None else coder.decode(ids[-1]) == value)
        limits = pa.array([0, *accumulate(0 if i is None else len(i) for i in ids)], pa.int32())
        flat = np.concatenate([np.empty(0, np.int32), *(i for i in ids if i is not None)])
        missing = pa.array([i is None for i in ids], pa.bool_())
        return [pa.ListArray.from_arrays(limits, pa.array(flat), mask=missing), pa.array(same, pa.bool_())]

    return map_column(docs, text, {"ids": "array<int>", "decodes": "boolean"}, work)


def decode_ids(rows: DataFrame, model_file: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Every row of ``rows`` with its ``ids`` replaced by their text; null ids have a null text."""
    name = _shipped(rows, model_file)
    return map_column(rows, ids, {text: "string"}, lambda column: [
        pa.array([None if x is None else _coder(name).decode(x) for x in column.to_pylist()], pa.string())])
