"""Quality rules on line sequences: a linear-chain conditional random field marks content and boilerplate.

Each line with a word is described by a few shares between 0 and 1. The field
weighs these together with the labels of neighbouring lines; Viterbi decoding
gives the likeliest labels of a whole text, and the share of words in content
lines decides whether the text is kept. The weights are trained by maximum
likelihood on a bounded sample of documents whose quality is known: lines of
good documents count as content, lines of bad ones as boilerplate.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockscope.llm.text_batch import DIGIT, MARK, STOP, SYMBOL, UPPER, TextBatch, groups

FEATURES = ("constant", "symbols", "marks", "capitals", "digits", "ends in a stop", "repeated line", "word repeated at once", "short")
BOILERPLATE, CONTENT = 0, 1

VERDICT_TYPE = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "content_share double, base_failed boolean, kept boolean"
)


@dataclass(frozen=True)
class LineModel:
    """Weights of the random field: label scores are linear in a line's features, plus one score per pair of labels."""

    emit: np.ndarray  # features x labels
    move: np.ndarray  # previous label x label

    def decode(self, features: np.ndarray) -> list[int]:
        """The likeliest labels of one text's lines."""
        gains = (features @ (self.emit[:, CONTENT] - self.emit[:, BOILERPLATE])).tolist()
        (bad_bad, bad_good), (good_bad, good_good) = self.move.tolist()
        bad, good, back = 0.0, gains[0], []
        for gain in gains[1:]:
            to_bad, to_good = (bad + bad_bad, good + good_bad), (bad + bad_good, good + good_good)
            back.append((int(to_bad[1] > to_bad[0]), int(to_good[1] >= to_good[0])))
            bad, good = max(to_bad), max(to_good) + gain
        labels = [int(good >= bad)]
        for previous in reversed(back):
            labels.append(previous[labels[-1]])
        return labels[::-1]


def line_features(batch: TextBatch, texts: list[str]) -> np.ndarray:
    """One row of ``FEATURES`` per line."""
    chars = np.maximum(batch.line_chars, 1)
    words = np.maximum(batch.line_words, 1)
    same = np.zeros(len(batch.codes), bool)
    same[1:] = (batch.codes[1:] == batch.codes[:-1]) & (batch.word_line[1:] == batch.word_line[:-1])
    twice = np.bincount(batch.word_line, weights=same, minlength=len(words))
    shares = [batch.line_kinds[:, kind] / chars for kind in (SYMBOL, MARK, UPPER, DIGIT)]
    return np.column_stack(
        [
            np.ones(len(words)),
            *(np.minimum(1.0, 4 * s) for s in shares),
            batch.last_kind == STOP,
            batch.repeated_lines(texts),
            twice / words,
            batch.line_words < 4,
        ]
    ).astype(float)


def judge_texts(texts: list[str | None], model: LineModel, min_words: int, min_content: float) -> pd.DataFrame:
    """Counts and verdict of each text, as described at ``judge``."""
    parts = []
    for group in groups(texts):
        batch = TextBatch(group)
        features = line_features(batch, group)
        content = np.zeros(len(features))
        lines = np.flatnonzero(batch.line_words > 0)
        for of_text in np.split(lines, np.flatnonzero(np.diff(batch.line_text[lines])) + 1):
            if len(of_text):
                content[of_text] = model.decode(features[of_text])
        words = batch.text_words
        repeats = batch.repeated_words()
        share = batch.per_text(content * batch.line_words) / np.maximum(words, 1)
        failed = (words < min_words) | (100 * repeats > 50 * words)
        parts.append(
            pd.DataFrame(
                {
                    "n_words": words,
                    "word_chars": batch.per_text(batch.line_chars),
                    "n_symbols": batch.per_text(batch.line_kinds[:, SYMBOL]),
                    "n_dup_lines": batch.per_text(features[:, FEATURES.index("repeated line")]).astype(np.int64),
                    "n_repeat_words": repeats,
                    "content_share": share,
                    "base_failed": failed,
                    "kept": ~failed & (share >= min_content),
                }
            )
        )
    return pd.concat(parts, ignore_index=True)


def judge(text: Column, model: LineModel, min_words: int = 50, min_content: float = 0.5) -> Column:
    """A struct with the counts of a text, the share of its words in content lines, and whether to keep it.

    ``base_failed`` is true for texts of fewer than ``min_words`` words or with
    more than half of their words in repeated three-word windows; ``kept`` is true
    for the others if ``content_share`` is at least ``min_content``. A null or empty
    text has no words and fails.
    """

    @F.pandas_udf(VERDICT_TYPE)
    def verdicts(texts: pd.Series) -> pd.DataFrame:
        return judge_texts(texts.tolist(), model, min_words, min_content)

    return verdicts(text)


def fit_line_model(labelled: DataFrame, text: str, good: str, max_documents: int = 1000) -> LineModel:
    """Train the field on at most ``max_documents`` rows of ``text`` with a 0/1 column ``good``.

    The rows with the lowest hash of their text are taken, so reruns train on the same ones;
    rows with a null text or label are left out. Without both labels the model
    calls every line content.
    """
    sample = (
        labelled.select(F.col(text).alias("text"), F.col(good).cast("int").alias("good"))
        .where("text IS NOT NULL AND good IN (0, 1)")
        .orderBy(F.xxhash64("text"), "good")
        .limit(max_documents)
        .toPandas()
    )
    if sample["good"].nunique() < 2:
        emit = np.zeros((len(FEATURES), 2))
        emit[0, CONTENT] = 1.0
        return LineModel(emit, np.zeros((2, 2)))
    return _train(*_sequences(sample["text"].tolist(), sample["good"].to_numpy()))


def _sequences(texts: list[str], good: np.ndarray, length: int = 40) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines of the sample in runs of up to ``length``: features, labels and which places hold a line."""
    runs, labels = [], []
    at = 0
    for group in groups(texts):
        batch = TextBatch(group)
        features = line_features(batch, group)
        for i in range(batch.texts):
            first = batch.first_line[i]
            lines = np.arange(first, first + batch.text_lines[i])
            lines = lines[batch.line_words[lines] > 0]
            for k in range(0, len(lines), length):
                runs.append(features[lines[k : k + length]])
                labels.append(good[at + i])
        at += batch.texts
    x = np.zeros((len(runs), length, len(FEATURES)))
    there = np.zeros((len(runs), length), bool)
    for i, run in enumerate(runs):
        x[i, : len(run)] = run
        there[i, : len(run)] = True
    return x, np.asarray(labels), there


def _train(x: np.ndarray, labels: np.ndarray, there: np.ndarray, steps: int = 150, rate: float = 0.2, decay: float = 1e-3) -> LineModel:
    """Maximise the penalised likelihood with Adam; expected counts come from forward and backward sums."""
    lines = there.sum()
    length = x.shape[1]
    theta = np.zeros(len(FEATURES) + 4)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    truth = np.eye(2)[labels]
    flat = x.reshape(-1, x.shape[2])
    seen_x = (there * (labels == 1)[:, None]).ravel() @ flat
    pairs_there = there[:, 1:] & there[:, :-1]
    seen_moves = (truth * pairs_there.sum(axis=1)[:, None]).T @ truth
    for step in range(1, steps + 1):
        move = np.exp(theta[-4:].reshape(2, 2))
        scores = np.ones((*there.shape, 2))
        scores[..., CONTENT] = np.exp(np.clip(x @ theta[:-4], -30, 30))
        forward = np.empty_like(scores)
        backward = np.ones_like(scores)
        forward[:, 0] = scores[:, 0] / scores[:, 0].sum(axis=1, keepdims=True)
        for i in range(1, length):
            f = (forward[:, i - 1] @ move) * scores[:, i]
            forward[:, i] = np.where(there[:, i, None], f / f.sum(axis=1, keepdims=True), forward[:, i - 1])
        for i in range(length - 2, -1, -1):
            b = (scores[:, i + 1] * backward[:, i + 1]) @ move.T
            backward[:, i] = np.where(there[:, i + 1, None], b / b.sum(axis=1, keepdims=True), 1.0)
        single = forward * backward
        single /= single.sum(axis=2, keepdims=True)
        double = forward[:, :-1, :, None] * move * (scores[:, 1:] * backward[:, 1:])[:, :, None, :]
        double /= double.sum(axis=(2, 3), keepdims=True)
        gradient = np.concatenate(
            (
                seen_x - (single[..., CONTENT] * there).ravel() @ flat,
                seen_moves.ravel() - double[pairs_there].sum(axis=0).ravel(),
            )
        )
        gradient = gradient / lines - decay * theta
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        theta += rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
    emit = np.zeros((len(FEATURES), 2))
    emit[:, CONTENT] = theta[:-4]
    return LineModel(emit, theta[-4:].reshape(2, 2))
