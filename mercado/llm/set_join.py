"""Exact joins of similar sets of word shingles.

Two sets match when their Jaccard similarity reaches ``percent``.  All sets are
ordered alike, shingles with the rarest words first, so that two matching sets
share a shingle within a short prefix of both.  Prefixes are posted by shingle;
where sets meet, their sizes and the shingle's places bound the overlap.  Only
pairs that could still match have their whole sets compared.

Groups of similar sets can be huge.  Sets that share a prefix shingle are therefore
first compared with one of them alone, and further pairs only if that leaves
their relation open.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercado.llm.texts import groups_of_texts, mix, utf8, word_hashes, words_of_texts
from mercado.llm.workers import share_package

CELLS = 21
_SLICES = 64
#: Rows that may be sent to all executors at once.
BROADCAST_ROWS = 2_000_000
#: Stands for a NULL id.
NO_ID = -1 << 63
_BUCKETS = 1024
#: Rarity from which a shingle's sets may not fit one task: words that occur
#: 200,000 times or more.
_TOO_COMMON = np.uint64(70)
#: Makes the parts of a text that are compared.
Splitter = Callable[[str], list[str]]


def word_cells(words: np.ndarray) -> np.ndarray:
    """The hash cell of each word."""
    return (words >> np.uint64(64 - CELLS)).astype(np.int64)


def _word_counts(prepare: Callable[[bytes], bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CELLS, dtype=np.int64)
        for batch in batches:
            for group in groups_of_texts(prepare(utf8(text.as_py())) for text in batch["text"]):
                np.add.at(counts, word_cells(word_hashes(b" ".join(group))), 1)
        parts = np.minimum(counts, 2**31 - 1).astype("<i4").reshape(_SLICES, -1)
        yield pa.record_batch({"slice": pa.array(range(_SLICES), pa.int32()),
                               "counts": pa.array([p.tobytes() for p in parts], pa.binary())})
    return run


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for i, raw in zip(batch["slice"].to_pylist(), batch["counts"]):
            totals[i] = totals.get(i, 0) + np.frombuffer(raw.as_buffer(), dtype="<i4").astype(np.int64)
    # Quarter powers of two are fine enough to tell rare from common.
    coarse = [np.minimum(4 * np.log2(t + 1), 255).astype(np.uint8).tobytes() for t in totals.values()]
    yield pa.record_batch({"slice": pa.array(list(totals), pa.int32()), "rarity": pa.array(coarse, pa.binary())})


def word_rarity(texts: DataFrame, prepare: Callable[[bytes], bytes] = bytes.lower) -> np.ndarray:
    """How common the words of all ``text`` are, by hash cell, in quarter powers of
    two: two million bytes whatever the size of the input.  ``prepare`` turns a text
    into words between white space."""
    share_package(texts.sparkSession)
    rows = (texts.select("text").mapInArrow(_word_counts(prepare), "slice int, counts binary")
            .repartition(_SLICES // 8, "slice").mapInArrow(_add_counts, "slice int, rarity binary").collect())
    rarity = np.zeros((_SLICES, (1 << CELLS) // _SLICES), dtype=np.uint8)  # an empty table has no rows
    for row in rows:
        rarity[row["slice"]] = np.frombuffer(row["rarity"], dtype=np.uint8)
    return rarity.reshape(-1)


def prefix_length(size: np.ndarray, percent: int) -> np.ndarray:
    """So many first shingles can't all be missing from a matching set."""
    return size - -(-size * percent // 100) + (size > 0)


def shingle_sets(group: list[bytes], width: int, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ordered shingles of all texts of a group, and where each text's begin,
    with their number at the end.  A text of fewer words is one shingle.  The top
    byte of a shingle says how common its rarest word is."""
    words, begins = words_of_texts(group)
    counts = np.diff(begins)
    width_of = np.minimum(counts, width)
    size = np.maximum(counts - width_of + 1, 0) * (counts > 0)
    text = np.repeat(np.arange(len(counts)), size)
    first = begins[text] + np.arange(len(text)) - np.repeat(np.cumsum(size) - size, size)
    common = rarity[word_cells(words)]
    hashes, rarest = width_of[text].astype(np.uint64), np.full(len(text), 255, dtype=np.uint8)
    for i in range(width):
        inside = i < width_of[text] if (counts < width).any() else slice(None)
        at = first[inside] + i
        hashes[inside] = mix(hashes[inside] * np.uint64(0x9E3779B97F4A7C15) + words[at])
        rarest[inside] = np.minimum(rarest[inside], common[at])
    shingles = rarest.astype(np.uint64) << np.uint64(56) | hashes >> np.uint64(8)
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def _parity(shingles: np.ndarray, begins: np.ndarray, words: int) -> np.ndarray:
    """``words`` 64-bit words per set with a bit per hash cell, set if the cell holds
    an odd number of the set's shingles.  Bits that differ between two sets are
    shingles that only one of them has."""
    bits = 64 * words
    owner = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    cell = (mix(shingles) >> np.uint64(32)).astype(np.int64) % bits
    odd = np.bincount(owner * bits + cell, minlength=(len(begins) - 1) * bits) % 2
    return np.packbits(odd.astype(np.uint8).reshape(-1, bits), axis=1, bitorder="little").view("<i8")


_POSTING = np.dtype([("shingle", "<i8"), ("set_id", "<i8"), ("size", "<i4"), ("place", "<i4")])


def _set_type(parity_words: int) -> np.dtype:
    return np.dtype([("id", "<i8"), ("part", "<i4"), ("set_id", "<i8"), ("size", "<i4"),
                     ("parity", "<i8", (parity_words,))])


def _profile(split: Splitter, width: int, percent: int, parity_words: int, rarity):
    """Packed rows: kind 0 has sets, 1 postings by bucket of their shingle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        posted: set[int] = set()
        sets, postings = [], []

        def packed() -> pa.RecordBatch:
            own = np.concatenate([*sets, np.empty(0, _set_type(parity_words))])
            all_posted = np.concatenate([*postings, np.empty(0, _POSTING)])
            sets.clear()
            postings.clear()
            bucket = mix(all_posted["shingle"].view(np.uint64)) % np.uint64(_BUCKETS)
            order = np.argsort(bucket, kind="stable")
            cuts = np.flatnonzero(np.diff(bucket[order].astype(np.int64), prepend=-1))
            rows = [(0, int(own["set_id"][0]) % _BUCKETS if len(own) else 0, own.tobytes())]
            rows += [(1, int(bucket[part[0]]), all_posted[part].tobytes()) for part in np.split(order, cuts) if len(part)]
            kinds, buckets, data = zip(*rows)
            return pa.record_batch({"kind": pa.array(kinds, pa.int32()), "bucket": pa.array(buckets, pa.int32()),
                                    "data": pa.array(data, pa.binary())})

        for batch in batches:
            parts = [split(text.as_py() or "") for text in batch["text"]]
            counts = [len(some) for some in parts]
            ids = np.repeat(batch["id"].to_numpy(), counts)
            numbers = np.concatenate([np.arange(n) for n in counts] or [[]])
            at = 0
            for group in groups_of_texts(utf8(part).lower() for some in parts for part in some):
                shingles, begins = shingle_sets(group, width, rarity.value)
                own = np.zeros(len(group), dtype=_set_type(parity_words))
                own["id"], own["part"] = ids[at:at + len(group)], numbers[at:at + len(group)]
                at += len(group)
                own["size"] = sizes = np.diff(begins)
                sums = np.zeros(len(sizes), dtype=np.uint64)
                if len(shingles):
                    sums[sizes > 0] = np.add.reduceat(mix(shingles), begins[:-1][sizes > 0])
                own["set_id"] = mix(sums + sizes.astype(np.uint64)).view(np.int64)
                own["parity"] = _parity(shingles, begins, parity_words)
                sets.append(own)
                # Equal sets of a task are posted once.
                new = [i for i, s in enumerate(own["set_id"].tolist()) if s not in posted and not posted.add(s)]
                new = np.array(new, dtype=np.int64)
                length = prefix_length(sizes[new], percent)
                place = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
                some = np.zeros(len(place), dtype=_POSTING)
                some["shingle"] = shingles[np.repeat(begins[new], length) + place].view(np.int64)
                some["set_id"], some["size"] = np.repeat(own["set_id"][new], length), np.repeat(sizes[new], length)
                some["place"] = place
                postings.append(some)
                if len(posted) > 1_000_000:
                    posted.clear()
                if sum(map(len, postings)) > 1_000_000:
                    yield packed()
        yield packed()
    return run


def _meet(parity_words: int):
    """Unpack sets and keep the postings of shingles that several sets have.  Those
    of very common words pass as they are: there may be too many for one task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []

        def rows(kind: int, found: np.ndarray) -> pa.RecordBatch:
            columns = {"kind": np.full(len(found), kind, dtype=np.int32)}
            columns |= {c: np.ascontiguousarray(found[c]) for c in found.dtype.names if c != "parity"}
            empty = lambda t: pa.nulls(len(found), t)
            parity = empty(pa.list_(pa.int64()))
            if "parity" in found.dtype.names:
                parity = pa.FixedSizeListArray.from_arrays(
                    pa.array(found["parity"].reshape(-1)), parity_words).cast(pa.list_(pa.int64()))
            types = {"kind": pa.int32(), "id": pa.int64(), "part": pa.int32(), "set_id": pa.int64(), "size": pa.int32(),
                     "shingle": pa.int64(), "place": pa.int32()}
            arrays = {c: pa.array(columns[c], t) if c in columns else empty(t) for c, t in types.items()}
            return pa.record_batch({**arrays, "parity": parity})

        for batch in batches:
            for kind, data in zip(batch["kind"].to_pylist(), batch["data"]):
                if kind == 0:
                    yield rows(0, np.frombuffer(data.as_buffer(), dtype=_set_type(parity_words)))
                    continue
                found = np.frombuffer(data.as_buffer(), dtype=_POSTING)
                common = found["shingle"].view(np.uint64) >> np.uint64(56) >= _TOO_COMMON
                if common.any():
                    yield rows(2, found[common])
                held.append(found[~common])
        found = np.concatenate([*held, np.empty(0, _POSTING)])
        held.clear()
        found = found[np.lexsort((found["set_id"], found["shingle"]))]
        same = found["shingle"][1:] == found["shingle"][:-1]
        again = same & (found["set_id"][1:] == found["set_id"][:-1])
        found, same = found[np.append(True, ~again)[:len(found)]], None
        same = found["shingle"][1:] == found["shingle"][:-1]
        yield rows(1, found[np.append(same, False)[:len(found)] | np.append(False, same)[:len(found)]])
    return run


class SetProfiles:
    """Sets of shingles of ``texts`` (``id``, ``text``) and where their prefixes meet.

    ``split`` makes the parts of a text that are sets of their own.  ``sets`` has a row
    per part: ``id``, ``part`` (its number), ``set_id`` (a hash of the whole set),
    ``size`` and ``parity``.  ``met`` has the sets of every prefix shingle that
    several have: ``shingle``, ``set_id``, ``size`` and ``place``.  A NULL id is
    ``NO_ID``.  All is written to ``folder`` in one pass over the texts."""

    def __init__(self, texts: DataFrame, folder: str, split: Splitter, width: int, percent: int, parity_words: int):
        spark = texts.sparkSession
        share_package(spark)
        self.texts = texts.select(F.coalesce("id", F.lit(NO_ID)).alias("id"), "text")
        self.split, self.width, self.percent = split, width, percent
        self.rarity = spark.sparkContext.broadcast(word_rarity(texts))
        (self.texts.mapInArrow(_profile(split, width, percent, parity_words, self.rarity),
                               "kind int, bucket int, data binary")
         .repartition("bucket").select("kind", "data")
         .mapInArrow(_meet(parity_words), "kind int, id long, part int, set_id long, size int, shingle long, "
                                          "place int, parity array<long>")
         .write.partitionBy("kind").parquet(folder))
        rows = spark.read.schema("kind int, id long, part int, set_id long, size int, shingle long, place int, "
                                 "parity array<long>").parquet(folder)
        self.sets = rows.filter("kind = 0").select("id", "part", "set_id", "size", "parity")
        posted = rows.select("shingle", "set_id", "size", "place")
        common = posted.filter(rows["kind"] == 2)
        several = (common.groupBy("shingle").agg(F.min("set_id").alias("lo"), F.max("set_id").alias("hi"))
                   .filter("lo != hi").select("shingle"))
        self.met = posted.filter(rows["kind"] == 1).union(
            common.join(several, "shingle").dropDuplicates(["shingle", "set_id"]).select(*posted.columns))

    def state(self) -> DataFrame:
        """``set_id`` and ``parity`` of every set that meets another."""
        parity = self.sets.select("set_id", "parity").join(
            self.met.select("set_id").distinct(), "set_id").dropDuplicates(["set_id"])
        return parity


def small(rows: DataFrame) -> DataFrame:
    """``rows`` marked for broadcast if there are few of them."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def could_match(percent: int, a: str, b: str) -> Column:
    """Whether sets of the given sizes that have their first common shingle at the
    given places can still match; ``a`` and ``b`` name structs."""
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    overlap = F.least(size_a - F.col(f"{a}.place"), size_b - F.col(f"{b}.place"))
    return ((F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * percent)
            & (overlap * (100 + percent) >= (size_a + size_b) * percent))


def pairs_with_leader(met: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a`` < ``b``) of each set and the leader of a shingle it meets: the
    one with the fewest rarer shingles, which is closest to what a group shares."""
    leader = met.groupBy("shingle").agg(F.min(F.struct("place", "set_id", "size")).alias("y"))
    return _pairs(met.select("shingle", F.struct("place", "set_id", "size").alias("x")).join(leader, "shingle"), percent)


def _pairs(joined: DataFrame, percent: int) -> DataFrame:
    a, b = F.col("x.set_id"), F.col("y.set_id")
    return (joined.filter((a != b) & could_match(percent, "x", "y"))
            .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct())


def open_pairs(met: DataFrame, state: DataFrame, undecided: Column, percent: int, parity_words: int) -> DataFrame:
    """Further pairs of sets that meet and for whose ``state`` (columns of ``x``
    and ``y``, by ``set_id``) the pair is ``undecided``.  ``state`` has the sets'
    ``parity``: too many differing bits rule a pair out."""
    rows = met.join(state, "set_id")
    side = lambda name: rows.select("shingle", F.struct(*[c for c in rows.columns if c != "shingle"]).alias(name))
    differ = sum(F.bit_count(F.col("x.parity")[i].bitwiseXOR(F.col("y.parity")[i])) for i in range(parity_words))
    # With d shingles in one set only, (size + size - d) / (size + size + d) is the similarity.
    total = F.col("x.size") + F.col("y.size")
    near = (total - differ) * 100 >= (total + differ) * percent
    return _pairs(side("x").join(side("y"), "shingle").filter(undecided & near), percent)


def whole_sets(profiles: SetProfiles, pairs: DataFrame) -> DataFrame:
    """``set_id`` and ``shingles`` (64-bit) of every set in ``pairs``, made anew from
    one text that has it."""
    split, width, shared = profiles.split, profiles.width, profiles.rarity
    wanted = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    places = (profiles.sets.select("set_id", "id", "part")
              .join(small(wanted), "set_id").dropDuplicates(["set_id"])
              .groupBy("id").agg(F.collect_list(F.struct("part", "set_id")).alias("sets")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, sets in zip(batch["text"], batch["sets"].to_pylist()):
                parts = split(text.as_py() or "")
                # Texts of repeated ids may lack a part; the other text has it.
                sets = [s for s in sets if s["part"] < len(parts)]
                chosen = [utf8(parts[s["part"]]).lower() for s in sets]
                if chosen:
                    shingles, begins = shingle_sets(chosen, width, shared.value)
                    yield pa.record_batch({
                        "set_id": pa.array([s["set_id"] for s in sets], pa.int64()),
                        "shingles": pa.array([shingles[i:j].tobytes() for i, j in zip(begins, begins[1:])],
                                             pa.binary()),
                    })

    return (profiles.texts.join(small(places), "id").select("text", "sets")
            .mapInArrow(run, "set_id long, shingles binary").dropDuplicates(["set_id"]))


def matching(pairs: DataFrame, sets: DataFrame, percent: int, orders: int = 1) -> DataFrame:
    """The ``pairs`` whose whole sets match.  With several ``orders``, sets must
    first share prefix shingles under that many different orders; the one that
    proposed the pair counts as the first."""

    def prefixes(shingles: np.ndarray) -> Iterator[np.ndarray]:
        length = int(prefix_length(np.array(len(shingles)), percent))
        for order in range(1, orders):
            ranks = mix(shingles + np.uint64(order))
            yield np.partition(ranks, length - 1)[:length]

    def match(a: bytes, b: bytes) -> bool:
        x, y = np.frombuffer(a, dtype=np.uint64), np.frombuffer(b, dtype=np.uint64)
        for p, q in zip(prefixes(x), prefixes(y)):
            if not len(np.intersect1d(p, q, assume_unique=True)):
                return False
        common = len(np.intersect1d(x, y, assume_unique=True))
        return common * 100 >= (len(x) + len(y) - common) * percent

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [match(x.as_py(), y.as_py()) for x, y in zip(batch["x"], batch["y"])]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda key, name: sets.select(F.col("set_id").alias(key), F.col("shingles").alias(name))
    return (pairs.join(side("a", "x"), "a").join(side("b", "y"), "b")
            .select("a", "b", "x", "y").mapInArrow(run, "a long, b long"))
