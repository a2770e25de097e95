"""Removing passages that repeat earlier ones anywhere in a corpus.

Texts are parsed by recompression.  In every round, neighbouring symbols are joined
into one whose name is a function of theirs alone, so equal passages get equal
symbols except near their ends.  No table of names is needed: the names of a round
are hashes, equal in all tasks.  A run of one symbol never pairs with itself; its
inner boundaries all look alike and count as one.

After the last round, every passage of the wanted length holds a symbol boundary
whose surroundings lie within the passage.  Surroundings that occur once in the
corpus settle all passages that hold them.  Only the others are compared.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercado.llm.key_filter import bucket_bits, bucket_cuts, frequent_keys
from mercado.llm.places import NO_ID, PLACE, after_first, by_home, places_of_rows, row_keys
from mercado.llm.texts import groups_of_texts, mix, utf8, words_of_texts
from mercado.llm.workers import share_package

_STEP = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_STEP, -1, 2**64))
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_TEXTS_AT_ONCE = 1 << 21
#: Passages that a task compares before it sends them.
_HELD = 2_000_000


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` words from each word on, where there are so many."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    powers = np.full(len(words), _STEP, dtype=np.uint64)
    powers[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(powers), dtype=np.uint64)])
    back = np.full(count, _BACK, dtype=np.uint64)
    back[0] = 1
    return mix((sums[size:] - sums[:count]) * np.cumprod(back))


def rounds_within(size: int) -> tuple[int, int]:
    """The number of rounds after which every run of ``size`` words still holds a
    boundary with its surroundings, and how many words these reach to each side.

    After r rounds a symbol has at most 2**r words, and whether two symbols meet
    at a place depends on 2**r - r words to each side."""
    rounds = 0
    while size - 2 ** (rounds + 1) + 1 >= 2 * (2 ** (rounds + 1) - rounds - 1):
        rounds += 1
    return rounds, (size - 2**rounds + 1) // 2


def symbol_starts(words: np.ndarray, text: np.ndarray, rounds: int) -> np.ndarray:
    """The first word of every symbol after ``rounds`` rounds; ``text`` numbers the
    text of each word, which symbols don't cross."""
    names, starts = words, np.arange(len(words))
    for step in range(rounds):
        # A symbol's name says whether it joins its right or its left neighbour.
        leans_left = (mix(names + np.uint64(step)) & np.uint64(1)).astype(bool)
        pair = ~leans_left[:-1] & leans_left[1:] & (text[starts[:-1]] == text[starts[1:]])
        at = np.flatnonzero(pair)
        names = names.copy()
        names[at] = mix(names[at] * np.uint64(_STEP) + names[at + 1])
        stays = np.ones(len(names), dtype=bool)
        stays[at + 1] = False
        names, starts = names[stays], starts[stays]
    return starts


class _Parse:
    """Symbol boundaries of a group of texts and the passages around them."""

    def __init__(self, group: list[bytes], size: int):
        self.size = size
        rounds, self.reach = rounds_within(size)
        self.words, self.begins = words_of_texts(group)
        self.text = np.repeat(np.arange(len(group)), np.diff(self.begins))
        starts = symbol_starts(self.words, self.text, rounds)
        inside = ((starts - self.reach >= self.begins[self.text[starts]])
                  & (starts + self.reach <= self.begins[self.text[starts] + 1]))
        self.boundaries = starts[inside]
        self.surroundings = run_hashes(self.words, 2 * self.reach)[self.boundaries - self.reach]

    def passages(self) -> np.ndarray:
        """The first word of every passage."""
        starts = np.arange(max(len(self.words) - self.size + 1, 0))
        return starts[self.text[starts] == self.text[starts + self.size - 1]]

    def boundary_in(self, passages: np.ndarray) -> np.ndarray:
        """The first boundary whose surroundings lie in each passage."""
        return np.searchsorted(self.boundaries, passages + self.reach)


def _grouped(batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes]]]:
    at = 0
    for group in groups_of_texts((utf8(text.as_py()) for text in batch["text"]), _TEXTS_AT_ONCE):
        yield at, group
        at += len(group)


def _repeats(texts: DataFrame, size: int) -> DataFrame:
    """``id``, ``version`` and ``starts`` of passages that start earlier too."""
    bits = bucket_bits(texts)

    def surroundings(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, group in _grouped(batch):
            yield _Parse(group, size).surroundings

    shared = texts.sparkSession.sparkContext.broadcast(frequent_keys(texts, surroundings, least=2))

    def packed(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, places = (np.concatenate(some) for some in zip(*held))
        order, new, later = after_first(keys, places)
        keys, places = keys[order], places[order]
        # Later ones of this task are settled.  Versions that start at one word are all sent, each once.
        new[1:] |= places[1:] != places[:-1]
        open_keys, open_places = keys[new & ~later], places[new & ~later]
        rows = [(b, open_keys[at].tobytes(), open_places[at].tobytes()) for b, at in bucket_cuts(open_keys, bits)]
        settled = np.array_split(places[later], 1 + later.sum() // 50_000)
        rows += [(int(mix(np.array([part["id"][0]]).view(np.uint64))[0] >> np.uint64(64 - bits)), b"", part.tobytes())
                 for part in settled if len(part)]
        buckets, own, at = zip(*rows)
        return pa.record_batch({"bucket": pa.array(buckets, pa.int32()), "keys": pa.array(own, pa.binary()),
                                "places": pa.array(at, pa.binary())})

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number = [], 0
        for batch in batches:
            ids, versions = batch["id"].to_numpy(), batch["version"].to_numpy()
            for first, group in _grouped(batch):
                parse = _Parse(group, size)
                passages = parse.passages()
                known = shared.value.holds(parse.surroundings)
                passages = passages[known[parse.boundary_in(passages)]] if len(passages) else passages
                text = parse.text[passages]
                places = np.empty(len(passages), dtype=PLACE)
                places["id"], places["version"] = ids[first + text], versions[first + text]
                places["start"] = passages - parse.begins[text]
                held.append((run_hashes(parse.words, size)[passages], places))
                number += len(passages)
                if number >= _HELD:
                    yield packed(held)
                    held, number = [], 0
        if number:
            yield packed(held)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, places, found = [np.empty(0, np.uint64)], [np.empty(0, PLACE)], []
        for batch in batches:
            for own, at in zip(batch["keys"], batch["places"]):
                at = np.frombuffer(at.as_buffer(), dtype=PLACE)
                if len(own.as_buffer()):
                    keys.append(np.frombuffer(own.as_buffer(), dtype=np.uint64))
                    places.append(at)
                else:
                    found.append(at)
        keys, places = np.concatenate(keys), np.concatenate(places)
        order, _, later = after_first(keys, places)
        found = np.concatenate([*found, places[order][later]])
        yield by_home(found, bits)

    return places_of_rows(texts.mapInArrow(send, "bucket int, keys binary, places binary")
                          .repartitionById(1 << bits, "bucket").mapInArrow(compare, "bucket int, places binary"), bits)


def remove_repeated_passages(documents: DataFrame, size: int = 20) -> DataFrame:
    """Every document (``doc_id``) without the words of passages that repeat earlier ones.

    Words lie between ASCII white space.  A word goes if it is in a run of ``size``
    words (2 or more) of its document that also starts earlier: in a document of smaller id,
    or before it in the same one.  Runs are judged on the given texts.  ``text`` has
    the words left, with single spaces; ``n_words`` counts the words given,
    ``n_removed`` those removed.

    A NULL text has no words.  A NULL id comes before all others.  Rows that share an
    id are versions of one document: all are returned, and a run isn't earlier than
    one that starts at the same word of another version.  Only ``doc_id`` and
    ``text`` are read."""
    share_package(documents.sparkSession)
    texts = documents.select(*row_keys(), "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, given, removed = [], [], []
            for text, starts in zip(batch["text"], batch["starts"]):
                words = _WORD.findall(utf8(text.as_py()))
                given.append(len(words))
                if starts.is_valid:
                    first = starts.values.to_numpy()
                    change = np.bincount(first, minlength=len(words) + 1) - np.bincount(first + size, minlength=len(words) + 1)
                    words = list(itertools.compress(words, np.cumsum(change[:-1]) == 0))
                removed.append(given[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.record_batch({"id": batch["id"], "text": pa.array(kept, pa.string()),
                                   "n_words": pa.array(given, pa.int64()), "n_removed": pa.array(removed, pa.int64())})

    return (texts.join(_repeats(texts, size), ["id", "version"], "left").select("id", "text", "starts")
            .mapInArrow(cut, "id long, text string, n_words long, n_removed long")
            .select(F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"), "text", "n_words", "n_removed"))
