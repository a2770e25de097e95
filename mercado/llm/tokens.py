"""Token ids of whole texts by a ``tokenizers`` file.

The library encodes every distinct piece of text once per task instead of every
occurrence.  Many texts are encoded together: Arrow cuts them and finds their distinct
pieces, and numpy puts the ids of these in the places where they occur.  A piece is white space (but for its last character) or one optional
white-space character followed by other characters.  Pre-tokenizers that keep
white space apart from, or in front of, the word after it also cut at all of
these places, so joining the ids of the pieces gives the ids of the text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PIECES = re.compile(r"\s+(?!\S)|\s?\S+")
#: A word of Latin letters that are one character in every Unicode normal form
#: in use, with a line break before it and marks after it.
_WORD_AND_MARKS = re.compile("(\\n?)( ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([.,;:!?]*)")
_LONGEST_KEPT = 100
#: White space that doesn't go with the word after it, in Arrow's syntax.  An empty line
#: between two words is a piece of its own.
_SPACE_AFTER_SPACE = r"[\t\v\f\r\x{85}\p{Z}][ \n]|\n |\n\n(?:[\s\v\x{85}\p{Z}]|\z)"
#: Bytes of text encoded at once.
_AT_ONCE = 1 << 22


def byte_letters() -> dict[int, str]:
    """The characters that stand for bytes in byte-level vocabularies: visible
    Latin-1 characters for themselves, all others from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


_BYTE_LETTERS = byte_letters()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` or else in ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Pieces(dict):
    """Ids of pieces as little-endian 32-bit bytes, filled on first use.  Pieces
    that don't begin with a line break stand for themselves after ``before``."""

    def __init__(self, tokenizer, before: str = ""):
        ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        self.ids, self.tokenize, self.before = ids, tokenizer.model.tokenize, before
        self.lower, self.spaceless = ids("A") == ids("a"), ids(" a") == ids("a")
        self.marks = {"": b""}
        self.ends = {mark: self.mark(mark) for mark in ".,;:!?"}
        self.bytes = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]
        # What a word of small ASCII letters is to the model.
        self.start = "" if self.spaceless or not before else _BYTE_LETTERS[ord(before)]

    def find(self, piece: str) -> bytes:
        word = _WORD_AND_MARKS.fullmatch(piece)
        if not word:
            return np.array(self.ids(piece), dtype="<u4").tobytes()
        # Letters alone are one pre-token, which the model takes as it is.
        text = word[2].lower() if self.lower else word[2]
        text = text.lstrip(" ") if self.spaceless else text
        letters = text.encode().decode("latin-1").translate(_BYTE_LETTERS)
        found = b"".join([self.bytes[t.id] for t in self.tokenize(letters)])
        return self.mark(word[1]) + found + self.mark(word[3])

    def mark(self, mark: str) -> bytes:
        """Ids of the line break before a word or the marks after it."""
        if mark not in self.marks:
            self.marks[mark] = np.array(self.ids(mark), dtype="<u4").tobytes()
        return self.marks[mark]

    def __missing__(self, piece: str) -> bytes:
        return self.find_all([piece])[0]

    def find_all(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece.  Plain words are kept once, without marks and in the case
        that the model sees."""
        known, lower, tokenize, start, ids = self.get, self.lower, self.tokenize, self.start, self.bytes
        found = list(map(known, pieces))
        for i in [i for i, x in enumerate(found) if x is None]:
            piece = pieces[i]
            mark = self.ends.get(piece[-1:])
            word = piece[:-1] if mark else piece
            if word.isalpha() and word.isascii():
                word = word.lower() if lower else word
                now = known(word)
                if now is None:
                    now = b"".join([ids[t.id] for t in tokenize(start + word)])
                    if len(word) <= _LONGEST_KEPT:
                        self[word] = now
                found[i] = now + mark if mark else now
            else:
                found[i] = self.find(piece if piece[:1] == "\n" else self.before + piece)
                if len(piece) <= _LONGEST_KEPT:
                    self[piece] = found[i]
        return found


class PieceEncoder:
    """Encodes texts without added special tokens, truncation or padding.  Ids
    of up to ``keep`` distinct pieces stay in memory between texts.

    The tokenizer must be a byte-level BPE whose words keep or drop the space
    before them."""

    def __init__(self, path: str, keep: int = 1_500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.keep = keep
        self.plain, self.spaced = _Pieces(self.tokenizer), _Pieces(self.tokenizer, before=" ")
        #: Texts with these are encoded whole: white space to Python's ``\\s``
        #: alone, and special tokens, which end the text before them.
        self.whole = [*"\x1c\x1d\x1e\x1f",
                      *(t.content for t in self.tokenizer.get_added_tokens_decoder().values())]
        #: Finds texts that aren't encoded with others.
        self.apart = "|".join([*map(re.escape, self.whole), *[_SPACE_AFTER_SPACE] * (not self.plain.spaceless)])

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text, NULL being empty."""
        if not text:
            return np.empty(0, dtype="<u4")
        if any(mark in text for mark in self.whole):
            return np.array(self.plain.ids(text), dtype="<u4")
        self._forget()
        pieces = text.split() if self.plain.spaceless else _PIECES.findall(text)
        return np.frombuffer(b"".join(map(self.plain.__getitem__, pieces)), dtype="<u4")

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, NULL being empty.  Few texts' ids are held at once."""
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // _AT_ONCE)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(texts)]):
            yield from self._encode_group(texts[start:end].fill_null(""))

    def _encode_group(self, texts: pa.Array) -> list[np.ndarray]:
        self._forget()
        apart = pc.match_substring_regex(texts, self.apart)
        if self.plain.spaceless:
            lists = pc.utf8_split_whitespace(pc.if_else(apart, "", texts))
        else:
            lists = pc.split_pattern(pc.replace_substring(pc.if_else(apart, "", texts), "\n", " \n"), " ")
        begins, coded = lists.offsets.to_numpy(), lists.values.dictionary_encode()
        piece, names = coded.indices.to_numpy(), coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self.plain.spaceless:
            found = self.plain.find_all(names)
        else:  # no space comes before a text's first piece
            first = [self.plain[names[i]] for i in piece[begins[:-1]].tolist()]
            piece = piece + np.int32(len(first))
            piece[begins[:-1]] = np.arange(len(first))
            found = [*first, *self.spaced.find_all(names)]
        counts = np.fromiter(map(len, found), np.int64, len(found)) // 4
        # Where each piece's ids are, less where they go.
        size = counts[piece]
        ends = np.append(0, np.cumsum(size))
        shift = (np.cumsum(counts) - counts)[piece] - ends[:-1]
        shift = shift.astype(np.int32) if ends[-1] < 1 << 31 else shift
        ids = np.frombuffer(b"".join(found), dtype="<u4")[np.repeat(shift, size) + np.arange(ends[-1], dtype=shift.dtype)]
        bounds = ends[begins].tolist()
        out = [ids[start:end] for start, end in zip(bounds, bounds[1:])]
        for i in np.flatnonzero(apart.to_numpy(zero_copy_only=False)).tolist():
            out[i] = self.encode(texts[i].as_py())
        return out

    def _forget(self) -> None:
        if len(self.plain) + len(self.spaced) > self.keep:
            self.plain, self.spaced = _Pieces(self.tokenizer), _Pieces(self.tokenizer, before=" ")


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> PieceEncoder:
    """One encoder for all tasks of a Python worker."""
    return PieceEncoder(path)
