"""Text quality as a generalised additive model with pairwise interactions.

A text is described by shares and averages of its characters, words and lines.
Each feature is cut into bins at quantiles of the training rows. Boosting visits
the features in turn, again and again, and each time adds a small step along a
shallow tree over that feature's bins, so that every feature ends up with a
lookup table from bin to score. The pairs of features that explain most of what
is left get two-dimensional tables in the same way. A score is the sum of the
looked-up values, turned into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockscope.llm.text_batch import DIGIT, INNER, MARK, STOP, SYMBOL, UPPER, TextBatch, groups

FEATURES = (
    "log_words", "word_length", "symbols", "marks", "capitals", "digits", "stops", "not_ascii",
    "line_words", "lines_with_stop", "repeated_lines", "repeated_words", "words_repeated_at_once", "distinct_words",
)


def text_features(texts: list[str | None]) -> np.ndarray:
    """One row of ``FEATURES`` per text; all are defined for texts without words too."""
    rows = []
    for group in groups(texts):
        batch = TextBatch(group)
        words = np.maximum(batch.text_words, 1)
        kinds = np.add.reduceat(batch.line_kinds, batch.first_line, axis=0)
        chars = np.maximum(batch.per_text(batch.line_chars), 1)
        lines = np.maximum(batch.per_text(batch.line_words > 0), 1)
        same = np.zeros(len(batch.codes), bool)
        same[1:] = (batch.codes[1:] == batch.codes[:-1]) & (batch.word_text[1:] == batch.word_text[:-1])
        distinct = np.bincount(np.unique(batch.word_text * batch.distinct + batch.codes) // max(batch.distinct, 1), minlength=batch.texts)
        rows.append(
            np.column_stack(
                [
                    np.log1p(batch.text_words),
                    chars / words,
                    *(kinds[:, kind] / chars for kind in (SYMBOL, MARK, UPPER, DIGIT, STOP, INNER)),
                    batch.text_words / lines,
                    batch.per_text((batch.last_kind == STOP) & (batch.line_words > 0)) / lines,
                    batch.per_text(batch.repeated_lines(group)) / lines,
                    batch.repeated_words() / words,
                    np.bincount(batch.word_text, weights=same, minlength=batch.texts) / words,
                    distinct / words,
                ]
            )
        )
    return np.concatenate(rows) if rows else np.empty((0, len(FEATURES)))


@dataclass(frozen=True)
class AdditiveModel:
    """Bin edges per feature, one lookup table per feature and one per chosen pair."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of features."""
        total = np.full(len(features), self.base)
        for i, (edges, table) in enumerate(zip(self.edges, self.tables, strict=True)):
            total += table[np.searchsorted(edges, features[:, i])]
        if self.pairs:
            bins = [np.searchsorted(edges, features[:, i]) for i, edges in enumerate(self.coarse)]
            for (i, j), table in self.pairs.items():
                total += table[bins[i], bins[j]]
        return _probability(total)


def _probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -35, 35)))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def _best_cut(gradient: np.ndarray, weight: np.ndarray, ridge: float) -> tuple[int, float]:
    """Where to cut a row of bins in two, and what the cut gains."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    gains = g[:-1] ** 2 / (w[:-1] + ridge) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + ridge) - g[-1] ** 2 / (w[-1] + ridge)
    return (int(np.argmax(gains)) + 1, float(gains.max())) if len(gains) else (0, 0.0)


def _tree(gradient: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """A tree of up to three leaves over ordered bins, as the value of each bin."""
    cut, gain = _best_cut(gradient, weight, ridge)
    parts = [slice(0, cut), slice(cut, None)] if gain > 0 else [slice(0, None)]
    if len(parts) == 2:
        inner = [_best_cut(gradient[p], weight[p], ridge) for p in parts]
        k = int(inner[1][1] > inner[0][1])
        if inner[k][1] > 0:
            at = inner[k][0] + (cut if k else 0)
            parts[k : k + 1] = [slice(parts[k].start, at), slice(at, parts[k].stop)]
    values = np.empty(len(gradient))
    for p in parts:
        values[p] = gradient[p].sum() / (weight[p].sum() + ridge)
    return values


def _pair_tree(gradient: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> tuple[np.ndarray, float]:
    """The best tree that cuts both features of a pair once: four quarters of a table, and its gain."""
    g, w = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)

    def quarters(s: np.ndarray) -> np.ndarray:
        a, left, top = s[:-1, :-1], s[:-1, -1:], s[-1:, :-1]
        return np.stack([a, left - a, top - a, s[-1, -1] - left - top + a])

    if min(gradient.shape) < 2:
        return np.zeros_like(gradient), 0.0
    qg, qw = quarters(g), quarters(w)
    gains = (qg**2 / (qw + ridge)).sum(axis=0)
    i, j = np.unravel_index(np.argmax(gains), gains.shape)
    values = np.empty_like(gradient)
    leaf = qg[:, i, j] / (qw[:, i, j] + ridge)
    values[: i + 1, : j + 1], values[: i + 1, j + 1 :] = leaf[0], leaf[1]
    values[i + 1 :, : j + 1], values[i + 1 :, j + 1 :] = leaf[2], leaf[3]
    return values, float(gains[i, j])


def train(features: np.ndarray, good: np.ndarray, rounds: int = 150, rate: float = 0.15, bins: int = 32, pairs: int = 5) -> AdditiveModel:
    """Fit the tables by cyclic boosting on rows of features with labels 0 or 1.

    With fewer than two labels every text gets the share of good rows (0.5 if there are none).
    """
    width = features.shape[1]
    mean = float(np.clip(good.mean(), 1e-3, 1 - 1e-3)) if len(good) else 0.5
    base = float(np.log(mean / (1 - mean)))
    if len(np.unique(good)) < 2:
        return AdditiveModel(base, [np.empty(0)] * width, [np.zeros(1)] * width, [], {})

    edges = [_edges(features[:, i], bins) for i in range(width)]
    binned = [np.searchsorted(e, features[:, i]) for i, e in enumerate(edges)]
    tables = [np.zeros(len(e) + 1) for e in edges]
    total = np.full(len(good), base)
    for _ in range(rounds):
        for i in range(width):
            p = _probability(total)
            size = len(tables[i])
            step = rate * _tree(np.bincount(binned[i], good - p, size), np.bincount(binned[i], p * (1 - p), size))
            tables[i] += step
            total += step[binned[i]]

    coarse = [_edges(features[:, i], 8) for i in range(width)]
    binned = [np.searchsorted(e, features[:, i]) for i, e in enumerate(coarse)]
    sizes = [len(e) + 1 for e in coarse]

    def fit_pair(i: int, j: int) -> tuple[np.ndarray, float]:
        p, cell = _probability(total), binned[i] * sizes[j] + binned[j]
        sums = [np.bincount(cell, v, sizes[i] * sizes[j]).reshape(sizes[i], sizes[j]) for v in (good - p, p * (1 - p))]
        return _pair_tree(*sums)

    ranked = sorted(combinations(range(width), 2), key=lambda pair: -fit_pair(*pair)[1])
    chosen = {pair: np.zeros((sizes[pair[0]], sizes[pair[1]])) for pair in ranked[:pairs]}
    for _ in range(rounds // 3):
        for (i, j), table in chosen.items():
            step = rate * fit_pair(i, j)[0]
            table += step
            total += step[binned[i], binned[j]]
    return AdditiveModel(base, edges, tables, coarse, chosen)


def features_of(text: Column) -> Column:
    """The features of a text column as an array of doubles."""

    @F.pandas_udf("array<double>")
    def described(texts: pd.Series) -> pd.Series:
        return pd.Series(list(text_features(texts.tolist())))

    return described(text)


def score_of(features: Column, model: AdditiveModel) -> Column:
    """The model's probability of good quality for a column made by ``features_of``."""

    @F.pandas_udf("double")
    def scored(rows: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(rows.to_numpy())) if len(rows) else np.empty(0))

    return scored(features)


def fit_quality_model(described: DataFrame, features: str, good: str, max_rows: int = 20_000) -> AdditiveModel:
    """Train on at most ``max_rows`` rows of a ``features_of`` column with a 0/1 column ``good``.

    Rows are taken by the lowest hash of their features, so reruns train on the
    same ones; rows without a label are left out.
    """
    sample = (
        described.select(F.col(features).alias("x"), F.col(good).cast("int").alias("y"))
        .where("y IN (0, 1)")
        .orderBy(F.xxhash64("x"), "y")
        .limit(max_rows)
        .toPandas()
    )
    x = np.stack(sample["x"].to_numpy()) if len(sample) else np.empty((0, len(FEATURES)))
    return train(x, sample["y"].to_numpy(float))
