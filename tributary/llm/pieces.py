"""Encode texts to the token ids of a SentencePiece BPE model, and decode ids back to texts.

BPE merges neighbouring pieces, best score first, until no neighbours make a
piece. A sequence of pieces is what these merges leave exactly if each two
neighbours, merged anew from their characters, come out as the same two. The
encoder therefore need not merge a whole text: from left to right it takes the
longest piece that fits its left neighbour, and steps back where none does.
There is one such sequence for any start of a text, so a position from which no
piece fits is noted and never tried again.

Texts are cut where no piece can reach across: before spaces, mostly before
punctuation, and around control characters. Each distinct part is encoded once
per task.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from string import punctuation

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from tributary.llm.words import slices

_SPACE = "▁"
#: Words, and pairs of neighbours, that a task remembers.
REMEMBERED = 300_000
_NEVER = float("-inf")


def encode(text: Column, model_file: str, end: bool = False) -> Column:
    """The token ids of each text, as the library gives them for the whole text; with ``end``, the end id follows.

    A null text counts as an empty one, which has no tokens but the end id. The
    model must be of type BPE with byte fallback and without user-defined
    symbols, and ``model_file`` must lie at the same path on every worker.
    """
    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(model_file)
        last = [encoder.model.eos_id()] if end else []
        for texts in batches:
            parts = [encoder.encode_all(part.to_pylist(), last) for _, part in slices(texts)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return ids(text)


def decode(ids: Column, model_file: str) -> Column:
    """The text of each list of token ids, as the library gives it. Null lists count as empty, null ids as absent."""
    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(model_file)
        for lists in batches:
            yield decoder.decode_all(lists)

    return texts(ids)


class Encoder:
    """Token ids of texts by pieces that fit their neighbours."""

    def __init__(self, model_file: str):
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
        self.ids = {model.id_to_piece(i): i for i in range(model.vocab_size()) if not special(i)}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        if model.unk_id() in self.bytes:
            raise ValueError(f"{model_file} has no byte fallback")
        self.finder = ahocorasick.Automaton()
        for piece in self.ids:
            self.finder.add_word(piece, len(piece))
        self.finder.make_automaton()
        self.words = self._cutter().findall
        self.known: dict[str, bytes] = {}
        self.fitting: dict[tuple[str, str], bool] = {}

    def _cutter(self) -> re.Pattern:
        """A pattern for the parts of a text that no piece reaches across.

        They are control characters that are in no piece, and runs of spaces, punctuation and other characters, in
        this order. A character that some piece has before punctuation holds what follows it, up to the next space.
        """
        pairs = {pair for piece in self.ids for pair in zip(piece, piece[1:])}
        lone = re.escape("".join(chr(c) for c in range(32) if not any(chr(c) in piece for piece in self.ids)))
        if not lone or any(right == _SPACE != left for left, right in pairs):
            return re.compile(r"(?s).+")
        marks = re.escape(punctuation)
        holds = re.escape("".join({left for left, right in pairs if right in punctuation and left not in punctuation + _SPACE}))
        held = f"(?:[{holds}][^{_SPACE}{lone}]*)?" if holds else ""
        return re.compile(f"[{lone}]|(?=(?s:.)){_SPACE}*[{marks}]*[^{_SPACE}{lone}{marks}{holds}]*{held}")

    def encode_all(self, texts: list[str], last: list[int]) -> pa.ListArray:
        """The ids of each text, followed by ``last``."""
        runs, ends, last = [], [0], array("i", last).tobytes()
        for text in texts:
            words = self.words(self.model.normalize(text))
            if len(self.known) > REMEMBERED:
                self.known = {}
            for word in set(words).difference(self.known):
                self.known[word] = self.encode_word(word)
            run = b"".join(map(self.known.__getitem__, words)) + last
            runs.append(run)
            ends.append(ends[-1] + len(run) // 4)
        ids = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(runs))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)

    def encode_word(self, word: str) -> bytes:
        """The ids of a word, four bytes each."""
        ids = array("i")
        for piece in self.split(word):
            known = self.ids.get(piece)
            ids.extend([known] if known is not None else [self.bytes[value] for value in piece.encode()])
        return ids.tobytes()

    def split(self, text: str) -> list[str]:
        """The pieces of ``text``; a character that is in no piece stands alone."""
        longest = [1] * len(text)
        for at, size in self.finder.iter(text):
            longest[at + 1 - size] = size
        longest.append(0)
        failed = bytearray(len(text) // 8 + 1)
        pieces, left, at, size = [], "", 0, longest[0]
        while size:
            end = at + size
            piece = text[at:end]
            fits = self.fitting.get((left, piece))
            if fits is None:
                fits = self.fits(left, piece)
            if fits and not failed[end >> 3] >> (end & 7) & 1:
                pieces.append(piece)
                left, at, size = piece, end, longest[end]
                continue
            size = self.shorter(piece)
            while not size:
                failed[at >> 3] |= 1 << (at & 7)
                piece = pieces.pop()
                at -= len(piece)
                size = self.shorter(piece)
                left = pieces[-1] if pieces else ""
        return pieces

    def shorter(self, piece: str) -> int:
        """The size of the next shorter piece that ``piece`` starts with, 0 if there is none."""
        size = len(piece) - 1
        while size > 1 and piece[:size] not in self.ids:
            size -= 1
        return size

    def fits(self, left: str, right: str) -> bool:
        """Whether merging the characters of both gives the two again (or ``right`` alone, if nothing is left of it)."""
        if len(self.fitting) > REMEMBERED:
            self.fitting = {}
        fits = self.merge(left + right) == ([left, right] if left else [right])
        self.fitting[left, right] = fits
        return fits

    def merge(self, text: str) -> list[str]:
        """Merge the characters of a short text, the best and then leftmost neighbours first."""
        pieces, get = list(text), self.scores.get
        scores = [get(a + b, _NEVER) for a, b in zip(pieces, pieces[1:])]
        while scores and (best := max(scores)) > _NEVER:
            at = scores.index(best)
            pieces[at:at + 2] = [pieces[at] + pieces[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = get(pieces[at - 1] + pieces[at], _NEVER)
            if at < len(scores):
                scores[at] = get(pieces[at] + pieces[at + 1], _NEVER)
        return pieces


class Decoder:
    """Texts of token ids, taken from one table with the bytes of each piece."""

    def __init__(self, model_file: str):
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.vocab_size()
        self.plain = np.array([not model.is_unknown(i) for i in range(size)])
        self.surface = pa.array([self._bytes(i) for i in range(size)], pa.large_binary())
        self.empty = np.array([model.is_control(i) for i in range(size)])

    def _bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        if self.model.is_control(i):
            return b""
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace(_SPACE, " ").encode()

    def decode_all(self, lists: pa.Array) -> pa.Array:
        """The text of each list, read as one run of bytes; the space before the first word is the encoder's own.

        Lists that such a run can't give, as those that end within a character, go through the library.
        """
        rows = [[i for i in row or [] if i is not None] for row in lists.to_pylist()] if lists.null_count or lists.flatten().null_count else None
        if rows is not None:
            lists = pa.array(rows, pa.list_(pa.int32()))
        ids = lists.flatten()
        bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
        taken = self.surface.take(ids)
        offsets = np.frombuffer(taken.buffers()[1], np.int64)[taken.offset:taken.offset + len(taken) + 1] if len(taken) else np.zeros(1, np.int64)
        data = (taken.buffers()[2] or pa.py_buffer(b"")).to_pybytes() if len(taken) else b""
        at = offsets[bounds]
        texts = []
        for row in range(len(lists)):
            run = data[at[row]:at[row + 1]]
            numbers = ids[int(bounds[row]):int(bounds[row + 1])].to_numpy()
            try:
                text = run.decode() if self.plain[numbers].all() and not self.empty[numbers[:-1]].any() else None
            except UnicodeDecodeError:
                text = None
            if text is None:
                text = self.model.decode(numbers.tolist())
            elif text[:1] == " ":
                text = text[1:]
            texts.append(text)
        return pa.array(texts, pa.string())
