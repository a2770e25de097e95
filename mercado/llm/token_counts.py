"""Counting the tokens of texts by merging ragged arrays of symbols.

New pre-tokens are held together as one flat array of symbols with the row that
each belongs to.  In every round each row merges its lowest-ranked pair wherever
it occurs, all rows at once; a row without a pair in the merge table is done,
and its surviving symbols are its tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercado.llm.texts import utf8
from mercado.llm.tokens import byte_letters
from mercado.llm.workers import share_package

#: How byte-level tokenizers cut text into pre-tokens.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_CHUNKS = regex.compile(r"\s+(?!\S)|\s?\S+")
#: Characters that newer Unicode tables may class otherwise than the tokenizer's.
_UNCOMMON = regex.compile(r"[^\x00-\u024f]")
_NO_RANK = np.int64(1) << 40


class MergeTable:
    """Merges of a byte-level BPE file, looked up by pair of symbols."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        letters = byte_letters()
        self.byte_symbol = np.array([vocab[letters[b]] for b in range(256)], dtype=np.int64)
        self.width = max(vocab.values()) + 1
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        self.special = [t["content"] for t in spec["added_tokens"]]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, ``_NO_RANK`` for pairs that never merge."""
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], _NO_RANK)


def count_symbols(words: list[bytes], table: MergeTable) -> np.ndarray:
    """How many tokens each of ``words``, non-empty pre-tokens, merges into."""
    counts = np.zeros(len(words), dtype=np.int64)
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    symbols = table.byte_symbol[np.frombuffer(b"".join(words), dtype=np.uint8)]

    def ranks_at(i: np.ndarray) -> np.ndarray:
        return np.where(row[i] == row[i + 1], table.rank(symbols[i], symbols[i + 1]), _NO_RANK)

    # rank[i] belongs to the pair of symbols i and i + 1.
    rank = np.append(ranks_at(np.arange(len(symbols) - 1)), _NO_RANK)
    while len(symbols):
        first = np.flatnonzero(np.diff(row, prepend=-1))
        sizes = np.diff(first, append=len(row))
        lowest = np.minimum.reduceat(rank, first)
        done = lowest == _NO_RANK
        if done.any():
            counts[row[first[done]]] = sizes[done]
            stay = np.repeat(~done, sizes)
            row, symbols, rank = row[stay], symbols[stay], rank[stay]
            lowest, sizes = lowest[~done], sizes[~done]
            if not len(symbols):
                break
        left = np.flatnonzero(rank == np.repeat(lowest, sizes))
        # Of overlapping pairs, as in "aaa", every second one merges.
        run = np.flatnonzero(np.diff(left, prepend=-2) != 1)
        left = left[(np.arange(len(left)) - np.repeat(run, np.diff(run, append=len(left)))) % 2 == 0]
        symbols[left] = table.merged[rank[left]]
        keep = np.ones(len(symbols), dtype=bool)
        keep[left + 1] = False
        at = left - np.arange(len(left))
        row, symbols, rank = row[keep], symbols[keep], rank[keep]
        changed = np.concatenate([at[at < len(symbols) - 1], at[at > 0] - 1])
        rank[changed] = ranks_at(changed)
        if at[-1] == len(symbols) - 1:
            rank[-1] = _NO_RANK
    return counts


class TokenCounter:
    """Counts tokens as the tokenizer file's own library does by default:
    special tokens inside a text count one, none are added.  Counts of up to
    ``keep`` distinct stretches of text stay in memory between texts."""

    def __init__(self, path: str, keep: int = 1_000_000):
        self.table = MergeTable(path)
        self.special = regex.compile("|".join(map(regex.escape, self.table.special)) or r"(?!)")
        self.keep = keep
        self.known: dict[str, int] = {}
        from tokenizers import Tokenizer

        self.pre_tokenizer = Tokenizer.from_file(path).pre_tokenizer
        self.byte_of = {letter: byte for byte, letter in byte_letters().items()}

    def _pre_tokens(self, chunk: str) -> list[bytes]:
        if _UNCOMMON.search(chunk):
            return [bytes(map(self.byte_of.__getitem__, word)) for word, _ in self.pre_tokenizer.pre_tokenize_str(chunk)]
        return [word.encode() for word in PRE_TOKENS.findall(chunk)]

    def _learn(self, chunks: list[str]) -> None:
        words = [self._pre_tokens(chunk) for chunk in chunks]
        flat = [word for group in words for word in group]
        counts = np.append(count_symbols(flat, self.table), 0) if flat else np.zeros(1, dtype=np.int64)
        first = np.cumsum([0, *map(len, words[:-1])])
        self.known.update(zip(chunks, np.add.reduceat(counts, first).tolist()))

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text, NULL being empty."""
        extra = np.zeros(len(texts), dtype=np.int64)
        cut = []
        for i, text in enumerate(texts):
            parts = [text or ""]
            if any(mark in parts[0] for mark in self.table.special):
                parts = self.special.split(parts[0])
                extra[i] = len(parts) - 1
            cut.append([chunk for part in parts for chunk in _CHUNKS.findall(part)])
        new = {chunk for chunks in cut for chunk in chunks if chunk not in self.known}
        if len(self.known) + len(new) > self.keep:
            self.known.clear()
            new = set().union(*cut)
        if new:
            self._learn(list(new))
        get = self.known.__getitem__
        return [sum(map(get, chunks)) + int(n) for chunks, n in zip(cut, extra)]


@lru_cache(maxsize=1)
def shared_counter(path: str) -> TokenCounter:
    """One counter for all tasks of a Python worker."""
    return TokenCounter(path)


def count_tokens(documents: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more
    than ``limit`` tokens) of every document.  A NULL or empty text has no bytes
    and no tokens; repeated rows each count.  Only ``doc_id`` and ``text`` are
    read."""

    share_package(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared_counter(tokenizer_path)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = part["text"].to_pylist()
                yield pa.record_batch({
                    "doc_id": part["doc_id"],
                    "n_bytes": pa.array([len(utf8(text)) for text in texts], pa.int64()),
                    "n_tokens": pa.array(counter.count(texts), pa.int64()),
                })

    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
