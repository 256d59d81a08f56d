"""Document quality learned from preference pairs, with a cut at a score quantile.

A Bradley-Terry model gives each document a strength, linear in features of its
text: the chance that document a is preferred to b is the logistic function of
the difference of their strengths.  Pairs take one good and one bad labelled
document, so only feature differences enter the loss.  The strength at the
quantile that parts bad from good labelled documents becomes the threshold.

Features describe the text alone: shares of kinds of characters, word lengths
and repetition.  They are computed for whole texts, many at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blendwise.llm.columns import draw_of, free_name
from blendwise.llm.words import Words, chunks, split_words

KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", "\t\x0b\x0c\r",
         ".", ",", "!", "?", "#", "*", "$", "%", "&", "|", "<>", "()[]{}", ":;", "'\"`", "-_=+~^", "/\\@"]
_KIND = np.full(256, len(KINDS), np.int64)
for _i, _chars in enumerate(KINDS):
    _KIND[np.frombuffer(_chars.encode(), np.uint8)] = _i
_KIND[128:] = len(KINDS) + 1
N_KINDS = len(KINDS) + 2
N_FEATURES = N_KINDS + 5


def features(words: Words) -> np.ndarray:
    """One row of features per text; zeros for a text without characters."""
    n = len(words.offsets) - 1
    length = np.diff(words.offsets)
    owner = np.repeat(np.arange(n) * N_KINDS, length)
    kinds = np.bincount(owner + _KIND[words.data], minlength=n * N_KINDS).reshape(n, N_KINDS)
    out = np.zeros((n, N_FEATURES))
    # Square roots let rare kinds of characters count.
    out[:, :N_KINDS] = np.sqrt(kinds / np.maximum(length, 1)[:, None])
    count = np.maximum(words.counts, 1)
    of_text = np.repeat(np.arange(n), words.counts)
    size = (words.ends - words.starts).astype(float)
    mean = np.bincount(of_text, size, minlength=n) / count
    spread = np.bincount(of_text, (size - mean[of_text]) ** 2, minlength=n) / count
    order = np.argsort(words.hashes)
    order = order[np.argsort(of_text[order].astype(np.uint16), kind="stable")]
    h, t = words.hashes[order], of_text[order]
    again = np.bincount(t[1:][(h[1:] == h[:-1]) & (t[1:] == t[:-1])], minlength=n) / count
    out[:, N_KINDS] = mean / 10
    out[:, N_KINDS + 1] = np.sqrt(spread) / 10
    out[:, N_KINDS + 2] = again
    out[:, N_KINDS + 3] = again / np.log2(count + 2)
    out[:, N_KINDS + 4] = np.log2(words.counts + 1) / 10
    return out


def features_of(texts: pa.Array) -> np.ndarray:
    return np.concatenate([np.zeros((0, N_FEATURES)),
                           *(features(split_words(texts.slice(a, b - a))) for a, b in chunks(texts))])


@dataclass(frozen=True)
class Ranking:
    """Strength = weights . features; ``threshold`` parts bad from good."""

    weights: np.ndarray
    threshold: float

    def scores(self, x: np.ndarray, cut: float) -> np.ndarray:
        """From 0 to 1, ``cut`` at the threshold."""
        return 1 / (1 + np.exp(-np.clip(x @ self.weights - self.threshold, -500, 500)) * (1 - cut) / cut)


def learn(x: np.ndarray, good: np.ndarray, pairs: int = 50_000, penalty: float = 1e-4, seed: int = 0) -> Ranking:
    """Fit the ranking to random pairs of a good and a bad row by Newton steps.

    With labels of one kind only there are no pairs; all strengths are then 0,
    and the threshold puts every document on the side of that label.
    """
    best, worst = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(best) or not len(worst):
        return Ranking(np.zeros(x.shape[1]), 1.0 if len(worst) else -1.0)
    rng = np.random.default_rng(seed)
    difference = x[rng.choice(best, pairs)] - x[rng.choice(worst, pairs)]
    scale = difference.std(axis=0) + 1e-3
    difference /= scale
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(np.clip(difference @ w, -500, 500)))
        gradient = difference.T @ p / pairs - penalty * w
        curve = (difference * (p * (1 - p))[:, None]).T @ difference / pairs + penalty * np.eye(len(w))
        step = np.linalg.solve(curve, gradient)
        w += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    w /= scale
    # The quantile of the strengths below which the share of bad labels lies.
    strength = np.sort(x @ w)
    return Ranking(w, float((strength[len(worst) - 1] + strength[len(worst)]) / 2))


def train(documents: DataFrame, labels: DataFrame, label: str = "quality", max_labelled: int = 20_000,
          doc_id: str = "doc_id", text: str = "text") -> Ranking:
    """Learn from at most ``max_labelled`` labelled documents, drawn by a hash of their id.

    ``labels`` has the id and ``label``, 1 for good and 0 for bad; null labels are
    left out.
    """
    drawn = (labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
             .select(F.col(doc_id).alias("doc_id"), (F.col(label) > 0).alias("good"))
             .orderBy(draw_of("doc_id", 0), "good").limit(max_labelled))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = features_of(batch.column("text"))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), N_FEATURES).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("good"), lists],
                                             ["doc_id", "good", "x"])

    id_type = documents.schema[doc_id].dataType.simpleString()
    rows = (documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
            .join(F.broadcast(drawn), "doc_id")
            .mapInArrow(describe, f"doc_id {id_type}, good boolean, x array<double>")
            .orderBy("doc_id").limit(max_labelled).collect())
    x = np.array([r["x"] for r in rows]).reshape(-1, N_FEATURES)
    return learn(x, np.array([r["good"] for r in rows], bool))


def with_score(documents: DataFrame, ranking: Ranking, cut: float = 0.7, text: str = "text") -> DataFrame:
    """``documents`` with ``score``, from 0 to 1; good documents have ``cut`` or more.

    Null text scores as empty text.
    """
    name = free_name(documents, "score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = ranking.scores(features_of(batch.column(at)), cut)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, name])

    at = documents.columns.index(text)
    schema = documents.select("*", F.lit(0.0).alias(name)).schema
    return documents.mapInArrow(score, schema)
