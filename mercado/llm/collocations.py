"""Mining phrases whose words occur together far more often than apart.

Counts of phrases form a stream that is read in two orders: by a phrase's first
words and by its last ones.  Merge joins of the sorted streams give the count of
each phrase's left and right part and of its extensions; no table of phrases is held
in memory.

Most word sequences of a corpus are rare.  Two passes over the texts therefore
find out which may be frequent, first words and pairs, then longer phrases made of
frequent pairs.  Only those are counted by their text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercado.llm.key_filter import KeyFilter, bucket_bits, bucket_cuts, frequent_keys
from mercado.llm.repeated_passages import run_hashes
from mercado.llm.texts import groups_of_texts, mix, utf8, word_hashes
from mercado.operators.ranking import rank_within

#: Turns A-Z into a-z, tabs into spaces and all that ends a piece into line breaks.
_PIECES = bytes(10 if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b
                for b in range(256))
_TEXTS_AT_ONCE = 1 << 21


class _Words:
    """The words of some texts of one language, with the number of each one's piece."""

    def __init__(self, group: list[bytes], language: str):
        self.data = b"\n".join(group).translate(_PIECES)
        self.hashes = word_hashes(self.data)
        letters = np.frombuffer(self.data, dtype=np.uint8)
        inside = (letters != 10) & (letters != 32)
        edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=np.int8(0), append=np.int8(0)))
        self.begins, self.ends = edges[::2], edges[1::2]
        self.piece = np.cumsum(letters == 10)[self.begins] if len(edges) else self.begins
        self.seed = word_hashes(b"." + language.encode().hex().encode())

    def keys(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each phrase of ``length`` words begins, and its key."""
        at = np.arange(max(len(self.hashes) - length + 1, 0))
        at = at[self.piece[at] == self.piece[at + length - 1]]
        return at, mix(run_hashes(self.hashes, length)[at] + self.seed * np.uint64(2 * length + 1))

    def phrase(self, at: int, length: int) -> str:
        words = self.data[self.begins[at]:self.ends[at + length - 1]].split(b" ")
        return b" ".join(filter(None, words)).decode()


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, _Words]]:
    for language in pc.unique(batch["lang"]).to_pylist():
        texts = batch["text"].filter(pc.equal(batch["lang"], language))
        for group in groups_of_texts((utf8(text.as_py()) for text in texts), _TEXTS_AT_ONCE):
            yield language, _Words(group, language)


def _made_of_frequent_pairs(words: _Words, length: int, known: KeyFilter) -> tuple[np.ndarray, np.ndarray]:
    pairs, keys = words.keys(2)
    frequent = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    frequent[pairs + 1] = known.holds(keys)
    so_far = np.cumsum(frequent)
    at, keys = words.keys(length)
    whole = so_far[at + length - 1] - so_far[at] == length - 1
    return at[whole], keys[whole]


def phrase_counts(documents: DataFrame, least: int, longest: int) -> DataFrame:
    """``lang``, ``phrase``, ``words`` (its length) and ``n``, its occurrences, of all
    phrases of up to ``longest`` words that occur ``least`` times or more.  An empty
    phrase of length 0 counts all words of its language."""
    spark = documents.sparkSession
    texts = documents.select("text", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    enough = min(least, 255)

    def short(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, words in _by_language(batch):
            yield from (words.keys(length)[1] for length in (1, 2))

    pairs = spark.sparkContext.broadcast(frequent_keys(texts, short, enough))

    def long(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, words in _by_language(batch):
            yield from (_made_of_frequent_pairs(words, length, pairs.value)[1] for length in range(3, longest + 1))

    phrases = spark.sparkContext.broadcast(frequent_keys(texts, long, enough))

    bits = bucket_bits(texts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Packed phrases and counts, by bucket of the phrase."""
        for batch in batches:
            for language, words in _by_language(batch):
                rows = [(0, "", np.array([len(words.hashes)]).tobytes())]
                for length in range(1, longest + 1):
                    at, keys = words.keys(length)
                    known = (pairs if length < 3 else phrases).value.holds(keys)
                    keys, first, counts = np.unique(keys[known], return_index=True, return_counts=True)
                    found = [words.phrase(i, length) for i in at[known][first].tolist()]
                    rows += [(b, "\n".join(found[part]), counts[part].tobytes()) for b, part in bucket_cuts(keys, bits)]
                buckets, found, counts = zip(*rows)
                yield pa.record_batch({"bucket": pa.array(buckets, pa.int32()), "lang": pa.array([language] * len(rows)),
                                       "phrases": pa.array(found, pa.string()), "counts": pa.array(counts, pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[str, str], int] = {}
        for batch in batches:
            for row in batch.to_pylist():
                for phrase, n in zip(row["phrases"].split("\n"), np.frombuffer(row["counts"], dtype=np.int64).tolist()):
                    key = row["lang"], phrase
                    totals[key] = totals.get(key, 0) + n
        kept = [(*key, len(key[1].split(" ")) if key[1] else 0, n) for key, n in totals.items() if n >= least or not key[1]]
        totals.clear()
        for i in range(0, len(kept), 100_000):
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(
                zip(*kept[i:i + 100_000]), (pa.string(), pa.string(), pa.int32(), pa.int64()))], ["lang", "phrase", "words", "n"])

    return (texts.mapInArrow(count, "bucket int, lang string, phrases string, counts binary")
            .repartitionById(1 << bits, "bucket").mapInArrow(add, "lang string, phrase string, words int, n long"))


def _whole(number: str | Column) -> Column:
    return (F.col(number) if isinstance(number, str) else number).cast("decimal(18,0)")


def collocations(documents: DataFrame, folder: str, least: int = 100, longest: int = 5, absorbed: int = 100,
                 most: int | None = 2000) -> DataFrame:
    """The ``most`` strongest phrases of every language, all if None.

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line breaks;
    words lie between spaces and tabs.  A phrase has 2 to ``longest`` words of one piece
    and occurs ``a`` times, ``least`` or more.  Cut into two parts that occur ``l`` and
    ``r`` times, it scores ``1000 * a * n / (l * r)``, rounded down, where ``n`` counts
    the language's words; its weakest cut decides, the first one of equals.  A
    phrase goes if a longer one holds it and occurs ``absorbed`` % as often or more.
    ``rank`` orders by score, then ``a``, both falling, then by phrase.

    NULL texts are empty; a NULL ``lang`` is ``und``.  Repeated rows all count.  Only
    ``text`` and ``lang`` are read.  The counts are written to ``folder``, which must be
    new and on shared storage."""
    spark = documents.sparkSession
    path = os.path.join(folder, "phrase_counts")
    phrase_counts(documents, least, longest).write.parquet(path)
    counts = spark.read.parquet(path)
    totals = counts.filter("words = 0").select("lang", F.col("n").alias("total"))

    last = F.col("words") - 1
    cuts = counts.filter("words > 1").select("*", F.explode(F.sequence(F.lit(1), last)).alias("cut"))
    words = lambda count: F.call_function("substring_index", F.col("phrase"), F.lit(" "), count)
    cuts = cuts.select("*", words(F.col("cut")).alias("left"), words(F.col("cut") - F.col("words")).alias("right"))

    def part(side: str, name: str) -> DataFrame:
        return counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)).hint("merge")

    parted = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    score = F.call_function("div", _whole("n") * _whole("total") * 1000, _whole("l") * _whole("r"))
    weakest = (parted.join(F.broadcast(totals), "lang").withColumn("score", score)
               .groupBy("lang", "phrase", F.col("n").alias("a"), F.col("total").alias("n"))
               .agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest")))

    # A phrase is the left part of those that add a word after it, the right part of those that add one before.
    longer = (cuts.filter(F.col("cut") == last).select("lang", F.col("left").alias("phrase"), "n")
              .union(cuts.filter("cut = 1").select("lang", "right", "n"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    alone = F.col("longer").isNull() | (_whole("longer") * 100 < _whole("a") * absorbed)
    strongest = (weakest.join(longer.hint("merge"), ["lang", "phrase"], "left").filter(alone)
                 .select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"))
    return (rank_within(strongest, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], "rank", most)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
