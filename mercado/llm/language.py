"""Language identification by nearest centroid.

A text becomes a vector of hashed character 1- to 3-grams, weighted by TF-IDF
and scaled to length one.  Every language has several centroids, found by
clustering its sample texts by cosine; the language of the nearest centroid
wins.  A text much further from it than that language's sample texts is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercado.llm.samples import sample_per_class
from mercado.llm.workers import share_package

UNKNOWN = "und"
_BITS = 14
_SLICE = 1 << 20
#: A text goes if its cosine is below this share of what nearly all sample texts reach.
_SLACK, _NEARLY_ALL = 0.4, 0.95
#: Texts of fewer n-grams (about 300 letters) have lower cosines.
_FULL = 900


class _Letters:
    """Which code points are letters, looked up by array."""

    table: np.ndarray | None = None

    @classmethod
    def get(cls) -> np.ndarray:
        if cls.table is None:
            cls.table = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
        return cls.table


def gram_counts(text: str | None) -> np.ndarray | None:
    """How often each hashed 1-, 2- and 3-gram of letters occurs; a run of other
    characters counts as one space.  None for texts without a letter."""
    counts = np.zeros(1 << _BITS, dtype=np.int64)
    letters, any_letter = _Letters.get(), False
    for start in range(0, len(text or ""), _SLICE):
        codes = np.frombuffer(text[start:start + _SLICE].lower().encode("utf-32-le", "replace"), dtype="<u4")
        letter = letters[codes]
        any_letter |= bool(letter.any())
        codes = np.where(letter, codes, np.uint32(32))
        codes = codes[letter | np.append(True, letter[:-1])]
        grams = codes
        for n in range(3):
            spread = (grams + np.uint32(n)) * np.uint32(0x9E3779B1)
            counts += np.bincount(spread >> np.uint32(32 - _BITS), minlength=len(counts))
            if n < 2:
                grams = grams[:-1] * np.uint32(0x01000193) + codes[n + 1:]
    return counts if any_letter else None


def _reach(counts: np.ndarray) -> float:
    """What part of a long text's cosine can be asked of a text."""
    return min(1.0, float(counts.sum()) / _FULL) ** 0.5


@dataclass
class LanguageModel:
    """``centroids`` has one unit vector per row, of the language in ``langs``;
    ``least_cosines`` are what texts of full length must reach."""

    idf: np.ndarray
    centroids: np.ndarray
    langs: list[str]
    least_cosines: np.ndarray

    def vector(self, counts: np.ndarray) -> np.ndarray:
        weights = np.log1p(counts).astype(np.float32) * self.idf
        return weights / (np.linalg.norm(weights) or 1)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine to its nearest centroid and whether that is too
        far.  Texts without a letter are ``UNKNOWN``, score 0 and rejected; if no
        language was learned, all others are ``UNKNOWN`` but not rejected."""
        counts = gram_counts(text)
        if counts is None or not self.langs:
            return UNKNOWN, 0.0, counts is None
        cosines = self.centroids @ self.vector(counts)
        best = int(cosines.argmax())
        score = float(np.clip(cosines[best], 0, 1))
        return self.langs[best], score, score < self.least_cosines[best] * _reach(counts)


def _cluster(vectors: np.ndarray, k: int, rounds: int = 20) -> np.ndarray:
    """Up to ``k`` unit centroids of unit vectors by spherical k-means."""
    centroids = vectors[np.linspace(0, len(vectors) - 1, min(k, len(vectors))).astype(int)].copy()
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        for c in range(len(centroids)):
            total = vectors[nearest == c].sum(axis=0)
            if (length := np.linalg.norm(total)) > 0:
                centroids[c] = total / length
    return centroids


def _least_cosine(vectors: np.ndarray, reach: np.ndarray, centroids: np.ndarray) -> float:
    """The limit for a language, from its sample texts' cosines to the others of their
    cluster; 0 if none has others."""
    nearest, found = (vectors @ centroids.T).argmax(axis=1), []
    for c in range(len(centroids)):
        own = vectors[nearest == c]
        if len(own) > 1:
            total = own.sum(axis=0)
            along = own @ total
            # Of unit vectors v and their sum t: v(t - v) = vt - 1, |t - v|^2 = |t|^2 - 2vt + 1.
            length = np.sqrt(np.maximum(total @ total - 2 * along + 1, 1e-9))
            found.append((along - 1) / length / reach[nearest == c])
    return max(0.0, float(np.quantile(np.concatenate(found), 1 - _NEARLY_ALL))) * _SLACK if found else 0.0


def fit(labelled: DataFrame, per_language: int = 600, clusters: int = 4) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of ``labelled`` (which also has
    ``doc_id``); rows without a language or a letter are passed over.

    About ``per_language`` texts of each language are used, and only their
    gram counts reach the Spark driver.  Without any, every text is unknown."""

    share_package(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(lang.as_py(), gram_counts(text.as_py())) for lang, text in zip(batch["lang"], batch["text"])]
            found = [(lang, np.minimum(c, 65_535)) for lang, c in found if c is not None]
            yield pa.record_batch({
                "lang": pa.array([lang for lang, _ in found], pa.string()),
                "grams": pa.array([np.flatnonzero(c).astype("<u2").tobytes() for _, c in found], pa.binary()),
                "counts": pa.array([c[c > 0].astype("<u2").tobytes() for _, c in found], pa.binary()),
            })

    rows = labelled.select("doc_id", "lang", "text").filter("lang is not null and text is not null")
    sample = sample_per_class(rows, "lang", per_language).orderBy("doc_id", "text").select("lang", "text")
    by_lang: dict[str, list] = {}
    for row in sample.mapInArrow(count, "lang string, grams binary, counts binary").collect():
        by_lang.setdefault(row["lang"], []).append(
            (np.frombuffer(row["grams"], dtype="<u2"), np.frombuffer(row["counts"], dtype="<u2")))

    spread = np.zeros(1 << _BITS, dtype=np.float64)
    for texts in by_lang.values():
        for grams, _ in texts:
            spread[grams] += 1 / len(texts)
    idf = np.log((1 + len(by_lang)) / (0.01 + spread)).astype(np.float32)
    model = LanguageModel(idf, np.zeros((0, 1 << _BITS), dtype=np.float32), [], np.zeros(0))
    centroids, least = [], []
    for lang, texts in sorted(by_lang.items()):
        vectors = np.zeros((len(texts), 1 << _BITS), dtype=np.float32)
        for i, (grams, counts) in enumerate(texts):
            vectors[i, grams] = counts
        reach = np.array([_reach(v) for v in vectors])
        vectors = np.array([model.vector(v) for v in vectors])
        centroids.append(_cluster(vectors, clusters))
        least += [_least_cosine(vectors, reach, centroids[-1])] * len(centroids[-1])
        model.langs += [lang] * len(centroids[-1])
    if centroids:
        model.centroids = np.concatenate(centroids)
        model.least_cosines = np.array(least)
    return model


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_rejected`` to
    ``documents``, which has a ``text`` column and keeps all of its others;
    columns that already have the new names are replaced."""
    share_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    new = ["lang_pred", "lang_score", "lang_rejected"]

    @F.pandas_udf("lang_pred string, lang_score double, lang_rejected boolean")
    def predict(texts):
        import pandas as pd

        return pd.DataFrame([shared.value.predict(text) for text in texts], columns=new)

    found = documents.drop(*new).withColumn("_found", predict(F.col("text").cast("string")))
    return found.select(*[c for c in found.columns if c != "_found"], "_found.*")
