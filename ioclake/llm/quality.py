"""Document quality by a generalised additive model with pairwise interactions.

Each feature of a text has a lookup table over its bins, some pairs of features
have one over pairs of bins, and a text's score is the sum of its entries. The
tables are learnt by boosting small trees on one feature (or pair) at a time, in
turn, so every table stays readable on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ioclake.llm import labelled

FEATURES = (
    "log_chars", "log_words", "word_length", "distinct_words", "distinct_pairs", "distinct_lines",
    "symbols", "digits", "capitals", "shouts", "marks", "non_ascii",
)
PRIOR = 1.0
#: Documents that score less are rejected.
KEEP_SCORE = 0.3


def text_features(text: str | None) -> list[float]:
    """The features of one whole text; a null text counts as empty."""
    data = (text or "").encode()
    words, lines = data.split(), data.split(b"\n")
    size, n = max(len(data), 1), max(len(words), 1)

    def share(characters: bytes) -> float:
        return (len(data) - len(data.translate(None, characters))) / size

    return [
        np.log1p(len(data)), np.log1p(len(words)), size / n, len(set(words)) / n,
        len(set(zip(words, words[1:]))) / max(n - 1, 1), len(set(lines)) / len(lines),
        share(b"#*$%&|<>"), share(b"0123456789"), share(bytes(range(65, 91))), share(b"!?"), share(b".,;:"),
        share(bytes(range(128, 256))),
    ]


def feature_rows(texts: pa.Array) -> np.ndarray:
    rows = [text_features(t.as_py()) for t in texts]
    return np.array(rows, float).reshape(-1, len(FEATURES))


def _best_cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best cut along the last axis: its gain, and the value of every bin after it."""
    g, w = gradient.cumsum(-1), weight.cumsum(-1)
    left, right = g / (w + PRIOR), (g[..., -1:] - g) / (w[..., -1:] - w + PRIOR)
    gain = g * left + (g[..., -1:] - g) * right
    cut = gain.argmax(-1)[..., None]
    values = np.where(np.arange(g.shape[-1]) <= cut, np.take_along_axis(left, cut, -1), np.take_along_axis(right, cut, -1))
    return np.take_along_axis(gain, cut, -1)[..., 0], values


def _tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """A tree of two levels over the bins of one feature, or of one cut per feature for two."""
    cuts = [np.tri(n, dtype=bool)[: max(n - 1, 1)] for n in gradient.shape]
    best, values = -np.inf, np.zeros_like(gradient)
    if gradient.ndim == 1:
        masks = cuts[0]
        first = np.where(masks, gradient, 0), np.where(masks, weight, 0)
        second = np.where(masks, 0, gradient), np.where(masks, 0, weight)
        (gain_a, value_a), (gain_b, value_b) = _best_cut(*first), _best_cut(*second)
        k = (gain_a + gain_b).argmax()
        return (gain_a + gain_b)[k], np.where(masks[k], value_a[k], value_b[k])
    for turned, masks in enumerate(cuts):
        g, w = (gradient.T, weight.T) if turned else (gradient, weight)
        (gain_a, value_a), (gain_b, value_b) = _best_cut(masks @ g, masks @ w), _best_cut(~masks @ g, ~masks @ w)
        k = (gain_a + gain_b).argmax()
        if (gain_a + gain_b)[k] > best:
            best = (gain_a + gain_b)[k]
            values = np.where(masks[k][:, None], value_a[k], value_b[k])
            values = values.T if turned else values
    return best, values


@dataclass
class AdditiveModel:
    """Lookup tables per feature and per chosen pair of features; ``score`` adds them up."""

    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    intercept: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray, bins: int = 32, pair_bins: int = 8, pairs: int = 6,
            rounds: int = 120, rate: float = 0.1) -> AdditiveModel:
        """Learn from feature rows and 0/1 labels. Without rows every score is 0.5."""
        count = rows.shape[1]
        cut = lambda n: [np.unique(np.quantile(x, np.linspace(0, 1, n + 1)[1:-1])) if len(x) else np.zeros(0) for x in rows.T]
        model = cls(cut(bins), cut(pair_bins), 0.0, [])
        model.tables = [np.zeros(len(e) + 1) for e in model.edges]
        if not len(rows):
            return model
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        model.intercept = float(np.log(share / (1 - share)))
        total = np.full(len(rows), model.intercept)

        def boost(place: np.ndarray, table: np.ndarray) -> float:
            """One small tree added to a table, and to the rows' totals; returns the tree's gain."""
            chance = 1 / (1 + np.exp(-total))
            sums = (np.bincount(place, x, table.size).reshape(table.shape) for x in (labels - chance, chance * (1 - chance)))
            gain, values = _tree(*sums)
            table += rate * values
            total[:] += rate * values.ravel()[place]
            return gain

        places = [np.searchsorted(e, x, side="right") for e, x in zip(model.edges, rows.T)]
        for _ in range(rounds):
            for place, table in zip(places, model.tables):
                boost(place, table)

        coarse = [np.searchsorted(e, x, side="right") for e, x in zip(model.coarse, rows.T)]
        shapes = {(i, j): (len(model.coarse[i]) + 1, len(model.coarse[j]) + 1) for i, j in combinations(range(count), 2)}
        crossed = {(i, j): coarse[i] * shape[1] + coarse[j] for (i, j), shape in shapes.items()}
        before, gains = total.copy(), {}
        for pair, place in crossed.items():
            gains[pair] = boost(place, np.zeros(shapes[pair]))
            total[:] = before
        chosen = sorted(gains, key=gains.get, reverse=True)[:pairs]
        model.pairs = {pair: np.zeros(shapes[pair]) for pair in chosen}
        for _ in range(rounds // 2):
            for pair, table in model.pairs.items():
                boost(crossed[pair], table)
        return model

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 per feature row."""
        total = np.full(len(rows), self.intercept)
        for edges, table, x in zip(self.edges, self.tables, rows.T):
            total += table[np.searchsorted(edges, x, side="right")]
        coarse = [np.searchsorted(e, x, side="right") for e, x in zip(self.coarse, rows.T)]
        for (i, j), table in self.pairs.items():
            total += table[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-total))


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_size: int = 20_000,
                      held_out: int | None = 0) -> AdditiveModel:
    """Learn from at most ``sample_size`` labelled documents outside the held-out hash bucket.

    Spark reads the whole texts; only their features and labels reach the driver.
    """
    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array(list(feature_rows(texts)), pa.list_(pa.float64()))

    found = labelled.sample(docs, labels, sample_size, held_out).select(features("text").alias("x"), "label").toPandas()
    rows = np.array(found["x"].tolist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort(rows.T)  # rows arrive in any order; sums shall not depend on it
    return AdditiveModel.fit(rows[order], (found["label"].to_numpy(float)[order] > 0).astype(float))


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """Score column from 0 to 1, higher for good texts; null and empty texts get one as well."""

    @F.arrow_udf("double")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.score(feature_rows(texts)))

    return compute(text)
