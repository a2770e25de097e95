"""Removing lines that repeat earlier lines of a corpus, exactly or nearly.

Lines are compared by an exact join of their sets of words.  A set's words are
ordered from rare to common, so that two sets that match share two words within a
short prefix of both.  Most pairs of such words occur in one line only; lines without
another pair match nothing and go no further.  Of equal sets only the first goes on.

Sets that share a pair are grouped around one of them, their leader.  Near copies
share many pairs but few leaders, so a set's words are sent to few groups.  Sets whose
sketches rule out every match don't go.  In the groups sizes and then whole sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercado.llm.key_filter import bucket_bits, frequent_keys
from mercado.llm.places import NO_ID, PLACE, after_first, row_keys
from mercado.llm.set_join import word_cells, word_rarity
from mercado.llm.texts import groups_of_texts, mix, utf8, words_and_begins
from mercado.llm.workers import share_package
from mercado.session import new_run_folder

_STEP = np.uint64(0x9E3779B97F4A7C15)
_TEXTS_AT_ONCE = 1 << 19
_LINES_AT_ONCE = 1 << 20
#: Groups that prefix words are dealt over, as a share of the words that may differ.
#: More groups make fewer pairs, but of more common words.
_GROUPS = 0.35
#: Sets that share a pair of words and are compared by their sketches; more all go on.
_SKETCHED = 64
#: Words of lines that a task holds before it sends them.
_HELD = 4_000_000


class _Sets:
    """Sets of words: ``words`` has ``sizes[0]`` of the first set, from rare to common,
    then those of the next."""

    def __init__(self, words: np.ndarray, sizes: np.ndarray, percent: int):
        self.words, self.sizes, self.percent = words, sizes, percent
        self.begins = np.cumsum(sizes) - sizes

    def _shared(self, sets: np.ndarray) -> np.ndarray:
        """How many words a matching set has in common with each of ``sets``, at least."""
        return -(-self.sizes[sets] * self.percent // 100)

    def only_equal(self) -> np.ndarray:
        """Whether a set is so small that only equal ones match it."""
        return self.sizes * 100 < self.percent * (self.sizes + 1)

    def sketches(self) -> np.ndarray:
        """64 bits for each set, set if an odd number of its words fall on them.  Two sets
        differ in as many words as bits, at least."""
        if not len(self.sizes):
            return np.empty(0, np.uint64)
        return np.bitwise_xor.reduceat(np.uint64(1) << (mix(self.words.astype(np.uint64)) >> np.uint64(58)), self.begins)

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Sets and keys made of two of their rarer words.  Two different sets that match
        share one.

        Matching sets have their ``k`` rarest common words within a prefix of both.
        Dealt over ``k - 1`` groups by their hashes, two of these words fall into one
        group, so only pairs within groups are needed."""
        sets, keys = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        larger, low, before = ~self.only_equal(), 1, 0
        while len(self.sizes) and low <= self.sizes.max() * 100 // self.percent:
            # Sizes from ``low`` to below twice that, and smaller ones that can match those.
            smallest = -(-low * self.percent // 100)
            groups = max(int(min(_GROUPS * low * (100 - self.percent) / 100 + 1, -(-smallest * self.percent // 100) - 1, 4095)), 1)
            # With as many groups as before, the smaller ones have the same keys again.
            some = np.flatnonzero(larger & (self.sizes >= (low if groups == before else smallest)) & (self.sizes < 2 * low))
            for start in range(0, len(some), _LINES_AT_ONCE):
                part = some[start:start + _LINES_AT_ONCE]
                length = np.minimum(self.sizes[part] - self._shared(part) + groups + 1, self.sizes[part])
                owner = np.repeat(np.arange(len(part), dtype=np.uint64), length)
                words = self.words[_ranges(self.begins[part], length)].astype(np.uint64)
                dealt = np.sort(owner << np.uint64(44) | mix(words) % np.uint64(groups) << np.uint64(32) | words)
                place, word, step = dealt >> np.uint64(32), dealt & np.uint64((1 << 32) - 1), 1
                while (same := np.flatnonzero(place[step:] == place[:-step])).size:
                    sets.append(part[(place[same] >> np.uint64(12)).astype(np.int64)])
                    keys.append(mix(word[same] * _STEP + word[same + step] + np.uint64(groups)))
                    step += 1
            low, before = 2 * low, groups
        return np.concatenate(sets), np.concatenate(keys)


class _Lines(_Sets):
    """The sets of words of all lines of some texts that have words.  ``text`` and ``line``
    number the lines; equal sets have one number in ``ids``."""

    def __init__(self, group: list[bytes], rarity: np.ndarray, percent: int):
        data = b"\n".join(group).lower()
        hashes, begins = words_and_begins(data)
        line = np.searchsorted(np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == 10), begins)
        new = np.diff(line, prepend=-1) != 0
        lines, owner = line[new], np.cumsum(new) - 1
        first_line = np.cumsum([0, *(text.count(b"\n") + 1 for text in group)])
        self.text = np.searchsorted(first_line, lines, side="right") - 1
        self.line = lines - first_line[self.text]
        # Sorted by line, then from rare to common: 20, 8 and 36 bits.
        words, sizes = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for start in range(0, len(lines), _LINES_AT_ONCE):
            i, j = np.searchsorted(owner, [start, start + _LINES_AT_ONCE])
            some = np.sort((owner[i:j] - start).astype(np.uint64) << np.uint64(44)
                           | rarity[word_cells(hashes[i:j])].astype(np.uint64) << np.uint64(36)
                           | hashes[i:j] & np.uint64((1 << 36) - 1))
            some = some[np.append(True, some[1:] != some[:-1])]
            sizes.append(np.bincount((some >> np.uint64(44)).astype(np.int64)))
            words.append(some & np.uint64((1 << 44) - 1))
        whole = np.concatenate(words)
        super().__init__(whole.astype("<u4"), np.concatenate(sizes), percent)
        self.ids = mix(np.add.reduceat(mix(whole), self.begins)) if len(self.sizes) else whole


def _ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one after the other."""
    return np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


def _match(words: np.ndarray, begins: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether the sets ``a`` and ``b`` match, pair by pair."""
    out = np.minimum(sizes[a], sizes[b]) * 100 >= np.maximum(sizes[a], sizes[b]) * percent
    at = np.flatnonzero(out)
    for i in range(0, len(at), 100_000):
        some = at[i:i + 100_000]
        x, y = a[some], b[some]
        pair = np.concatenate([np.repeat(np.arange(len(some)), sizes[x]), np.repeat(np.arange(len(some)), sizes[y])])
        both = np.sort(pair.astype(np.uint64) << np.uint64(32)
                       | words[np.concatenate([_ranges(begins[x], sizes[x]), _ranges(begins[y], sizes[y])])])
        twice = both[1:][both[1:] == both[:-1]] >> np.uint64(32)
        common = np.bincount(twice.astype(np.int64), minlength=len(some))
        out[some] = common * 100 >= (sizes[x] + sizes[y] - common) * percent
    return out


def _matches_earlier(keys: np.ndarray, places: np.ndarray, words: np.ndarray, begins: np.ndarray,
                     sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether each posting matches an earlier one of its key."""
    order, new, later = after_first(keys, places)
    start = np.flatnonzero(new)[np.cumsum(new) - 1] if len(new) else order
    found, open_ = np.zeros(len(keys), dtype=bool), np.flatnonzero(later)
    # The group's first line settles most; then the one before, the one before that, and so on.
    back = 0
    while len(open_):
        other = open_ - back if back else start[open_]
        earlier = (places["id"][order[other]] != places["id"][order[open_]]) | (
            places["start"][order[other]] != places["start"][order[open_]])
        hit = earlier & _match(words, begins, sizes, order[open_], order[other], percent)
        found[order[open_[hit]]] = True
        back += 1
        open_ = open_[~hit & (open_ - back > start[open_])]
    return found


def _may_match(keys: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, percent: int) -> np.ndarray:
    """Whether each set may match another one of its key, by size and sketch.  ``keys`` are sorted."""
    new = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
    found = np.diff(np.append(np.flatnonzero(new), len(keys)))[np.cumsum(new) - 1] > _SKETCHED
    for step in range(1, _SKETCHED):
        a = np.flatnonzero(keys[step:] == keys[:-step])
        if not len(a):
            break
        b = a + step
        total = sizes[a] + sizes[b]
        differ = np.maximum(np.bitwise_count(sketches[a] ^ sketches[b]).astype(np.int64), np.abs(sizes[a] - sizes[b]))
        near = (total - differ) * 100 >= (total + differ) * percent
        found[a[near]] = found[b[near]] = True
    return found


def _batches_of_sets(rows: pa.RecordBatch, percent: int) -> _Sets:
    """The sets in a column ``words``."""
    words = [np.frombuffer(x.as_buffer(), dtype="<u4") for x in rows["words"]]
    return _Sets(np.concatenate([*words, np.empty(0, "<u4")]), np.array([len(x) for x in words], dtype=np.int64), percent)


def _lines_that_meet(texts: DataFrame, percent: int, shared, rarity) -> DataFrame:
    """Lines whose set or a pair of its words may occur again: ``set_id``, ``id``, ``version``,
    ``start`` and the set's ``words``.  Lines with an equal one before them in the same
    task are ``again``; their ``set_id`` is their own and they have no words."""

    def packed(held: list[tuple]) -> pa.RecordBatch:
        ids, places, sizes, words = (np.concatenate(some) for some in zip(*held))
        order, new, later = after_first(ids, places)
        again, first = np.zeros(len(ids), dtype=bool), np.zeros(len(ids), dtype=bool)
        again[order[later]], first[order[new]] = True, True
        own = mix(places["id"].view(np.uint64) * _STEP + places["start"].astype(np.uint64))
        offsets = pa.array(np.append(0, np.cumsum(sizes * 4)), pa.int32())
        sets = pa.Array.from_buffers(pa.binary(), len(ids), [None, offsets.buffers()[1], pa.py_buffer(words.tobytes())])
        alone = _Sets(words, sizes, percent).only_equal()
        return pa.record_batch({
            "set_id": pa.array(np.where(again, own, ids).view(np.int64)), "again": pa.array(again),
            "id": pa.array(places["id"].copy()), "version": pa.array(places["version"].copy()),
            "start": pa.array(places["start"].copy()),
            "words": pc.if_else(pa.array(first & ~alone), sets, pa.scalar(None, pa.binary()))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number = [], 0
        for batch in batches:
            ids, versions, at = batch["id"].to_numpy(), batch["version"].to_numpy(), 0
            for group in groups_of_texts((utf8(text.as_py()) for text in batch["text"]), _TEXTS_AT_ONCE):
                lines = _Lines(group, rarity.value, percent)
                some, keys = lines.pairs()
                chosen = shared.value.holds(lines.ids)
                chosen[some[shared.value.holds(keys)]] = True
                chosen = np.flatnonzero(chosen)
                places = np.empty(len(chosen), dtype=PLACE)
                text = at + lines.text[chosen]
                places["id"], places["version"], places["start"] = ids[text], versions[text], lines.line[chosen]
                sizes = lines.sizes[chosen]
                held.append((lines.ids[chosen], places, sizes, lines.words[_ranges(lines.begins[chosen], sizes)]))
                at += len(group)
                number += int(sizes.sum())
                if number >= _HELD:
                    yield packed(held)
                    held, number = [], 0
        if held:
            yield packed(held)

    return texts.mapInArrow(run, "set_id long, again boolean, id long, version int, start int, words binary")


def _groups(sets: DataFrame, percent: int, shared, parts: int) -> DataFrame:
    """``leader`` and ``set_id`` of sets that share a pair of words with others.  Any two
    that share one have a leader in common."""

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _batches_of_sets(batch, percent)
            some, keys = whole.pairs()
            held = shared.value.holds(keys)
            some = some[held]
            yield pa.record_batch({"key": pa.array(keys[held].view(np.int64)),
                                   "set_id": pa.array(batch["set_id"].to_numpy()[some]),
                                   "size": pa.array(whole.sizes[some].astype(np.int32)),
                                   "sketch": pa.array(whole.sketches()[some].view(np.int64))})

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [tuple(batch[c].to_numpy() for c in ("key", "set_id", "size", "sketch")) for batch in batches]
        if held:
            keys, ids, sizes, sketches = (np.concatenate(some) for some in zip(*held))
            order = np.lexsort((ids, keys))
            near = _may_match(keys[order], sizes[order].astype(np.int64), sketches[order].view(np.uint64), percent)
            keys, ids = keys[order[near]], ids[order[near]]
            new = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
            leader = ids[np.flatnonzero(new)[np.cumsum(new) - 1]]
            other = leader != ids
            yield pa.record_batch({"leader": pa.array(leader[other]), "set_id": pa.array(ids[other])})

    pairs = (sets.select("set_id", "words").mapInArrow(keys_of, "key long, set_id long, size int, sketch long").repartition(parts, "key")
             .mapInArrow(lead, "leader long, set_id long").distinct())
    return pairs.select("leader", F.explode(F.array("leader", "set_id")).alias("set_id")).distinct()


def _repeats(texts: DataFrame, percent: int) -> DataFrame:
    """``id``, ``version`` and ``starts`` (line numbers) of lines that match an earlier one."""
    spark, parts = texts.sparkSession, 1 << bucket_bits(texts)
    rarity = spark.sparkContext.broadcast(word_rarity(texts))

    def keys_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for group in groups_of_texts((utf8(text.as_py()) for text in batch["text"]), _TEXTS_AT_ONCE):
            lines = _Lines(group, rarity.value, percent)
            yield np.concatenate([lines.ids[lines.only_equal()], lines.pairs()[1]])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            sets, places = _batches_of_sets(batch, percent), np.zeros(len(batch), dtype=PLACE)
            places["id"], places["start"] = batch["id"].to_numpy(), batch["start"].to_numpy()
            held.append((batch["leader"].to_numpy(), batch["set_id"].to_numpy(), places, sets.sizes, sets.words))
        if held:
            leaders, ids, places, sizes, words = (np.concatenate(some) for some in zip(*held))
            held.clear()
            found = _matches_earlier(leaders, places, words, np.cumsum(sizes) - sizes, sizes, percent)
            yield pa.record_batch({"set_id": pa.array(np.unique(ids[found]))})

    shared = spark.sparkContext.broadcast(frequent_keys(texts, keys_of, least=2))
    folder = new_run_folder(spark, "lines")
    copies = Window.partitionBy("again", "set_id").orderBy("id", "start")
    (_lines_that_meet(texts, percent, shared, rarity)
     .withColumn("again", F.col("again") | (F.rank().over(copies) > 1))
     .withColumn("words", F.when(~F.col("again"), F.col("words"))).write.parquet(folder))
    lines = spark.read.parquet(folder)
    sets = lines.filter("words IS NOT NULL").select("set_id", "id", "start", "words")
    near = (_groups(sets, percent, shared, parts).join(sets, "set_id").repartition(parts, "leader")
            .select("leader", "set_id", "id", "start", "words").mapInArrow(compare, "set_id long").distinct())
    return (lines.select("set_id", "again", "id", "version", "start").join(near.withColumn("near", F.lit(True)), "set_id", "left")
            .filter("again OR near").groupBy("id", "version").agg(F.collect_set("start").alias("starts")))


def repeated_lines(documents: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id`` and ``line`` (from 0) of every line that matches one before it, in
    order of ``doc_id`` and line number.

    Lines match when the Jaccard similarity of their sets of words is at least
    ``percent`` %; case of A-Z doesn't count.  Lines without words never match.  NULL
    ids come first and aren't returned.  Rows that share a ``doc_id`` are versions of
    one document; lines of one number aren't earlier than each other.  Only ``doc_id``
    and ``text`` are read."""
    share_package(documents.sparkSession)
    return (_repeats(documents.select(*row_keys(), "text"), percent).filter(F.col("id") != NO_ID)
            .select(F.col("id").alias("doc_id"), F.explode("starts").alias("line")).distinct())


def _text_left(text: Column, repeats: Column) -> Column:
    """An array with ``text`` without the lines numbered in ``repeats``, empty if no words
    are left; the text as it is if ``repeats`` is NULL."""
    def without(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), repeats)
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    # As an element of an array, the list of lines is made once and not for every line.
    left = F.transform(F.array(F.split(text, "\n")), without)
    return F.when(repeats.isNull(), F.array(text)).otherwise(F.filter(left, lambda t: t.rlike(r"[^\x09-\x0d ]")))


def without_repeated_lines(documents: DataFrame, percent: int = 80) -> DataFrame:
    """``documents`` without the lines that ``repeated_lines`` finds, each version of a
    document by its own text.  All columns stay; documents that lose all their words go.
    Rows with a NULL id stay as they are."""
    share_package(documents.sparkSession)
    columns = documents.columns
    spark, folder = documents.sparkSession, new_run_folder(documents.sparkSession, "repeated_lines")
    _repeats(documents.select(*row_keys(), "text"), percent).filter(F.col("id") != NO_ID).write.parquet(folder)
    repeats = spark.read.parquet(folder)

    def row_hash(ids, versions) -> np.ndarray:
        return mix(np.asarray(ids, np.int64).view(np.uint64) * _STEP + np.asarray(versions, np.int64).view(np.uint64))

    # Texts that surely have no repeats needn't be shuffled.
    known = spark.sparkContext.broadcast(frequent_keys(
        repeats.select("id", "version"), lambda batch: iter([row_hash(batch["id"], batch["version"])]), least=1))

    @F.arrow_udf("boolean")
    def has_repeats(ids: pa.Array, versions: pa.Array) -> pa.Array:
        return pa.array(known.value.holds(row_hash(ids, versions)))

    rows = documents.select(F.struct(*columns).alias("row"), *row_keys()).withColumn("check", has_repeats("id", "version"))
    rows = (rows.filter("check").drop("check").join(repeats, ["id", "version"], "left")
            .unionByName(rows.filter("NOT check").drop("check").withColumn("starts", F.lit(None).cast("array<int>"))))
    return rows.select("row", F.explode(_text_left(F.col("row.text"), F.col("starts"))).alias("left")).select(
        *[F.col("left").alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in columns])
