"""Grouping spelling variants: words one edit apart from a far more frequent one.

Each word of the vocabulary makes all strings that one deleted or replaced letter
gives.  They are looked up in Bloom filters of the vocabulary, one for each length of
word, which every task holds; their size is fixed.  Only strings found there are
shuffled and joined with the vocabulary itself, which drops false positives.
Inserted letters need no strings of their own: they are deletions seen from the
longer word.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercado.llm.texts import mix
from mercado.llm.workers import share_package

_STEP = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_STEP, -1, 2**64))
_LETTER = np.random.default_rng(40_013).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Blocks of all filters together, of 64 bits each: 64 MB.
_BLOCKS = 1 << 23
#: Longer words share the last filter.
_LENGTHS = 64
_AT_ONCE = 1 << 21
_WORDS_HELD = 500_000


def vocabulary(documents: DataFrame, shortest: int = 6, least: int = 5) -> DataFrame:
    """``word`` and ``n`` of all words of ``shortest`` letters or more that occur
    ``least`` times or more in ``text``.

    Words are runs of A-Z, a-z and the characters from U+00C0 to U+00FF; only A-Z
    becomes lower-case.  NULL texts have none."""
    run = re.compile(rb"[a-z\xc0-\xff]{%d,}" % shortest)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.record_batch({"word": pa.array([w.decode("latin-1") for w in counts], pa.string()),
                                    "n": pa.array(list(counts.values()), pa.int64())})

        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(run.findall((text.as_py() or "").encode("latin-1", "replace").lower()))
                if len(counts) > _WORDS_HELD:
                    yield rows()
                    counts.clear()
        yield rows()

    return (documents.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least))


def _bits(keys: np.ndarray) -> np.ndarray:
    """The four bits of its block that each key sets."""
    one = np.uint64(1)
    return np.bitwise_or.reduce([one << (keys >> np.uint64(6 * i) & np.uint64(63)) for i in range(4)])


class LengthFilters:
    """Blocked Bloom filters of words, one for each length.

    A key's block lies in the share of its length; shares follow the number of words."""

    def __init__(self, sizes: dict[int, int]):
        number = np.zeros(_LENGTHS + 1)
        for length, n in sizes.items():
            number[min(length, _LENGTHS)] += n
        blocks = 1 + (number / max(number.sum(), 1) * (_BLOCKS - _LENGTHS - 1)).astype(np.int64)
        # A small vocabulary needs no more than two blocks a word.
        self.blocks = np.minimum(blocks, 2 * number.astype(np.int64) + 1)
        self.first = np.cumsum(self.blocks) - self.blocks
        self.table: np.ndarray | None = None

    def place(self, keys: np.ndarray, length: int) -> np.ndarray:
        share = min(length, _LENGTHS)
        return self.first[share] + ((keys >> np.uint64(32)) % np.uint64(self.blocks[share])).astype(np.int64)

    def holds(self, keys: np.ndarray, length: int) -> np.ndarray:
        bits = _bits(keys)
        return self.table[self.place(keys, length)] & bits == bits


def _matrix(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(words), dtype=np.uint8).reshape(len(words), -1)


def _by_length(batch: pa.RecordBatch) -> Iterator[list[bytes]]:
    groups: dict[int, list[bytes]] = {}
    for word in batch["word"].to_pylist():
        groups.setdefault(len(word), []).append(word.encode("latin-1"))
    for length, words in groups.items():
        rows = max(1, _AT_ONCE // (length * 128))
        for i in range(0, len(words), rows):
            yield words[i:i + rows]


def _sums(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each letter's share of its word's hash, and the place factors."""
    factors = np.full(letters.shape[1], _STEP, dtype=np.uint64)
    factors[0] = 1
    factors = np.cumprod(factors)
    return _LETTER[letters] * factors, factors


def vocabulary_filters(vocabulary: DataFrame) -> LengthFilters:
    """Filters of all ``word`` values."""
    spark = vocabulary.sparkSession
    length = F.least(F.length("word"), F.lit(_LENGTHS))
    filters = LengthFilters({r["length"]: r["n"] for r in
                             vocabulary.groupBy(length.alias("length")).agg(F.count("*").alias("n")).collect()})
    slices = 64
    width = -(-int(filters.blocks.sum()) // slices)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in _by_length(batch):
                keys = mix(_sums(_matrix(words))[0].sum(axis=1))
                at = filters.place(keys, len(words[0]))
                order = np.argsort(at)
                at, bits = at[order], _bits(keys)[order]
                cuts = np.flatnonzero(np.diff(at // width, prepend=-1))
                for i, j in zip(cuts, [*cuts[1:], len(at)]):
                    yield pa.record_batch({"slice": pa.array([int(at[i] // width)], pa.int32()),
                                           "at": pa.array([at[i:j].tobytes()]), "bits": pa.array([bits[i:j].tobytes()])})

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, at, bits in zip(batch["slice"].to_pylist(), batch["at"], batch["bits"]):
                table = tables.setdefault(number, np.zeros(width, dtype=np.uint64))
                np.bitwise_or.at(table, np.frombuffer(at.as_buffer(), dtype=np.int64) - number * width,
                                 np.frombuffer(bits.as_buffer(), dtype=np.uint64))
        for number, table in tables.items():
            yield pa.record_batch({"slice": pa.array([number], pa.int32()), "table": pa.array([table.tobytes()])})

    rows = (vocabulary.select("word").mapInArrow(mark, "slice int, at binary, bits binary")
            .repartition("slice").mapInArrow(join, "slice int, table binary"))
    whole = np.zeros((slices, width), dtype=np.uint64)
    for row in rows.collect():  # 64 MB at most in all
        whole[row["slice"]] = np.frombuffer(row["table"], dtype=np.uint64)
    filters.table = whole.reshape(-1)
    return filters


def _edits(words: list[bytes], alphabet: np.ndarray, filters: LengthFilters) -> Iterator[tuple[bytes, bytes]]:
    """Each word with the strings one edit away that may be words."""
    letters = _matrix(words)
    count, length = letters.shape
    shares, factors = _sums(letters)
    whole = shares.sum(axis=1)
    if length > 1:
        before = np.cumsum(shares, axis=1) - shares
        after = whole[:, None] - before - shares
        found = filters.holds(mix(before + after * _BACK), length - 1)
        found[:, 1:] &= letters[:, 1:] != letters[:, :-1]  # within a run, all deletions give one string
        for i, at in zip(*(some.tolist() for some in np.nonzero(found))):
            yield words[i], words[i][:at] + words[i][at + 1:]
    for letter in alphabet:
        found = filters.holds(mix(whole[:, None] - shares + _LETTER[letter] * factors), length) & (letters != letter)
        for i, at in zip(*(some.tolist() for some in np.nonzero(found))):
            yield words[i], words[i][:at] + bytes([letter]) + words[i][at + 1:]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of a ``word`` and another, ``near``, that differ by one letter
    inserted, deleted or replaced, in both directions.  Letters are below U+0100."""
    spark = vocabulary.sparkSession
    share_package(spark)
    filters = spark.sparkContext.broadcast(vocabulary_filters(vocabulary))
    letters = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().collect()
    alphabet = np.frombuffer("".join(r["letter"] for r in letters).encode("latin-1"), dtype=np.uint8)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in _by_length(batch):
                pairs = list(_edits(words, alphabet, filters.value))
                yield pa.record_batch({"word": pa.array([a.decode("latin-1") for a, _ in pairs], pa.string()),
                                       "near": pa.array([b.decode("latin-1") for _, b in pairs], pa.string())})

    found = vocabulary.select("word").mapInArrow(probe, "word string, near string")
    true = found.join(vocabulary.select(F.col("word").alias("near")), "near")
    back = F.when(F.length("word") > F.length("near"), F.array(F.struct("word", "near"), F.struct(
        F.col("near").alias("word"), F.col("word").alias("near")))).otherwise(F.array(F.struct("word", "near")))
    return true.select(F.inline(back))


def spelling_variants(vocabulary: DataFrame, folder: str, times: int = 5) -> DataFrame:
    """What each ``word`` of a vocabulary with counts ``n`` is a variant of.

    ``form`` is the most frequent word one letter away (the first in code-point order of
    equals), if it occurs ``times`` times as often or more; else NULL.  ``root`` is the
    last word that following forms leads to, the word itself if it has none.
    ``n_near`` counts the words one letter away and ``form_n`` is the form's ``n``.

    Words must be distinct, not empty, and of letters below U+0100.  ``folder`` must be
    new and on shared storage; tables between the steps are written there."""
    spark = vocabulary.sparkSession

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(os.path.join(folder, name))
        return spark.read.parquet(os.path.join(folder, name))

    words = vocabulary.select("word", F.col("n").cast("long").alias("n"))
    best = (near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
            .groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best")))
    often = -F.col("best.col1")
    is_form = often >= F.col("n") * times
    rows = written(words.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, often).alias("form_n")), "forms")

    # Every step doubles how far a word's link reaches.  Counts grow along the way, so it ends.
    links, step = rows.filter("form IS NOT NULL").select("word", F.col("form").alias("root")), 0
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        joined = written(links.join(onward, "root", "left").select(
            "word", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved")), f"roots_{step}")
        links, step = joined.select("word", "root"), step + 1
        if joined.filter("moved").isEmpty():
            break
    return (rows.join(links, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
