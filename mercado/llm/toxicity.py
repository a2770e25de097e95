"""Toxicity scores by a factorization machine over hashed terms.

A text is the set of its hashed lower-case words and word beginnings.  Besides a weight, each term
has a short vector, and the product of two terms' vectors is the weight of the
pair, so that words which mean little alone can count together.

Sample texts are few and terms many, so only terms that toxic texts hold more or less
often than chance has it have a say, alone or together with another one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercado.llm.samples import sample_per_class
from mercado.llm.texts import PLAIN_WORDS, utf8, word_hashes
from mercado.llm.workers import share_package

BITS = 18
#: Share of the loss that toxic texts have, whatever their share of the sample.
_PRIOR = 0.2
_LEAST_STEPS = 500


def terms(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's words and of the words' first four and
    five bytes, which inflected forms share."""
    data = utf8(text).translate(PLAIN_WORDS)
    hashes = [word_hashes(data, first) for first in (None, 4, 5)]
    return np.unique(np.concatenate(hashes) >> np.uint64(64 - BITS)).astype(np.int32)


@dataclass
class ToxicityModel:
    """``place`` maps hashed terms to rows of ``weights`` and ``factors``; row 0
    is for terms without a say."""

    place: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Between 0 and 1; higher is likelier toxic."""
        rows = self.place[terms(text)]
        rows = rows[rows > 0]
        factors = self.factors[rows]
        pairs = (factors.sum(axis=0) ** 2 - (factors**2).sum(axis=0)).sum() / 2
        return float(_sigmoid(self.bias + self.weights[rows].sum() + pairs))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _surprise(toxic: np.ndarray, held: np.ndarray, share: float) -> np.ndarray:
    """How far the number of toxic texts is from chance, in standard deviations."""
    return np.abs(toxic - held * share) / np.sqrt(np.maximum(held * share * (1 - share), 1e-9))


def _telling_terms(texts: list[np.ndarray], labels: np.ndarray, share: float, least_texts: int,
                   alone: float, paired: float, most_paired: int) -> np.ndarray:
    """Terms whose surprise is at least ``alone``, and those that reach ``paired`` together
    with another one.  Pairs are looked for among the ``most_paired`` most common of
    the other terms."""
    count = lambda some: np.bincount(np.concatenate([*some, np.empty(0, np.int32)]), minlength=1 << BITS)
    held = count(texts)
    telling = (held >= least_texts) & (_surprise(count([t for t, y in zip(texts, labels) if y]), held, share) >= alone)
    others = np.argsort(-np.where(telling | (held < least_texts), 0, held), kind="stable")[:most_paired]
    column = np.full(1 << BITS, -1)
    column[others] = np.arange(len(others))
    has = np.zeros((len(texts), len(others)), dtype=np.float32)
    for row, text in zip(has, texts):
        at = column[text]
        row[at[at >= 0]] = 1
    toxic = has[labels > 0]
    pairs = np.triu(_surprise(toxic.T @ toxic, has.T @ has, share) >= paired, 1)
    telling[others[pairs.any(axis=0) | pairs.any(axis=1)]] = True
    return np.flatnonzero(telling)


def _train(texts: list[np.ndarray], labels: np.ndarray, factors: int, rounds: int,
           shrink: float, **choice) -> ToxicityModel:
    """Adagrad on the log loss, with an L1 penalty that keeps uninformative terms
    at exactly zero."""
    share = labels.mean() if len(labels) else 0.5
    known = _telling_terms(texts, labels, share, **choice)
    place = np.zeros(1 << BITS, dtype=np.int32)
    place[known] = np.arange(1, len(known) + 1)
    random = np.random.default_rng(5)
    size = len(known) + 1
    table = np.zeros((size, factors + 1))
    table[:, 1:] = random.normal(0, 0.1, (size, factors))
    seen, bias = np.full(table.shape, 1e-2), np.log(_PRIOR / (1 - _PRIOR))
    weight = np.where(labels > 0, _PRIOR / max(share, 1e-9), (1 - _PRIOR) / max(1 - share, 1e-9))
    rows = [place[t] for t in texts]
    rows = [np.append(r[r > 0], 0) for r in rows]
    # Vectors start small and would vanish under the full penalty before they learn.
    penalty = np.append(shrink, np.full(factors, shrink / 10))
    for _ in range(max(rounds, -(-_LEAST_STEPS * 128 // max(len(rows), 1)))):
        order = random.permutation(len(rows))
        for start in range(0, len(order), 128):
            batch = order[start:start + 128]
            sizes = np.array([len(rows[i]) for i in batch])
            flat, first = np.concatenate([rows[i] for i in batch]), np.cumsum(sizes) - sizes
            found = table[flat]
            sums = np.add.reduceat(found, first)
            squares = np.add.reduceat(found[:, 1:] ** 2, first)
            margin = bias + sums[:, 0] + (sums[:, 1:] ** 2 - squares).sum(axis=1) / 2
            error = (_sigmoid(margin) - labels[batch]) * weight[batch] / len(batch)
            slope = np.repeat(sums, sizes, axis=0) - found
            slope[:, 0] = 1
            slope *= np.repeat(error, sizes)[:, None]
            used, inverse = np.unique(flat, return_inverse=True)
            step = np.stack([np.bincount(inverse, weights=column, minlength=len(used)) for column in slope.T], axis=1)
            seen[used] += step**2
            rate = 0.1 / np.sqrt(seen[used])
            new = table[used] - rate * step
            table[used] = np.sign(new) * np.maximum(np.abs(new) - rate * penalty, 0)
            table[0] = 0
            bias -= 0.1 * error.sum()
    return ToxicityModel(place, table[:, 0].copy(), table[:, 1:].copy(), float(bias))


def fit(documents: DataFrame, labels: DataFrame, per_class: int = 4000, factors: int = 4, rounds: int = 8,
        shrink: float = 1e-3, least_texts: int = 3, alone: float = 3.0, paired: float = 6.0,
        most_paired: int = 2000) -> ToxicityModel:
    """Learn from the ``text`` of ``documents`` and ``toxic`` (0 or 1) of ``labels``, which
    share ``doc_id``.

    About ``per_class`` labels of each class are drawn before any text is read, and
    only the hashed terms of their texts reach the Spark driver.  Rows without a label
    are passed over; without any rows, every text scores one half."""

    share_package(documents.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({
                "toxic": batch["toxic"],
                "terms": pa.array([terms(t.as_py()).tobytes() for t in batch["text"]], pa.binary()),
            })

    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("toxic is not null")
    drawn = sample_per_class(known, "toxic", per_class).select("doc_id", "toxic")
    sample = (documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("toxic", "text")
              .mapInArrow(hashed, "toxic int, terms binary").orderBy("terms", "toxic").collect())
    texts = [np.frombuffer(row["terms"], dtype=np.int32) for row in sample]
    return _train(texts, np.array([row["toxic"] for row in sample], dtype=float), factors,
                  rounds, shrink, least_texts=least_texts, alone=alone, paired=paired, most_paired=most_paired)


def score_texts(documents: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to
    ``documents``, which has a ``text`` column and keeps all of its others;
    columns that already have the new names are replaced.  NULL and empty texts
    get the score of a text without known terms."""
    share_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        return pd.Series([shared.value.score(text) for text in texts], dtype="float64")

    return (documents.withColumn("score", score(F.col("text").cast("string")))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
