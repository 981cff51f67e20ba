"""Language identification with unigram pieces, summed over all segmentations of a word.

Each language has a probability for every piece of a fixed public vocabulary. A
word's likelihood is the sum, over all ways to cut it into pieces, of the product
of their probabilities, found with the forward algorithm. The probabilities are
learned by expectation maximisation from words of known languages. A text's
score adds the logarithms of its words' likelihoods.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockscope.llm.text_batch import groups
from flockscope.operators.ranking import top_n_per_group

UNKNOWN = "und"
MAX_PIECE = 16  # the longest piece that SentencePiece learns by default
_LETTERS = regex.compile(r"\p{L}+")
_GROUP_CHARS = 1 << 24  # larger groups repeat more words
_CHUNK, _CHUNK_LETTERS = 4_000, 100_000  # words whose segmentations are summed together, and their letters


def vocabulary_pieces(model_file: str) -> list[str]:
    """The lower-case letter strings of up to ``MAX_PIECE`` letters in a SentencePiece vocabulary."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {model.id_to_piece(i).lstrip("▁").lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if len(p) <= MAX_PIECE and _LETTERS.fullmatch(p))


@dataclass(frozen=True)
class Pieces:
    """The vocabulary as a tree of letters: a string is followed letter by letter from node to node."""

    alphabet: np.ndarray  # sorted code points
    follow: np.ndarray  # node x letter -> node, 0 where no piece goes on; node 1 is the root
    ends: np.ndarray  # node -> number of the piece that ends there, or -1
    count: int

    @classmethod
    def of(cls, pieces: Iterable[str]) -> Pieces:
        pieces = sorted(set(pieces))
        alphabet = sorted({c for p in pieces for c in p})
        places = {c: i for i, c in enumerate(alphabet)}
        follow, ends = [[0] * (len(alphabet) + 1) for _ in range(2)], [-1, -1]
        for number, piece in enumerate(pieces):
            node = 1
            for c in piece:
                if not follow[node][places[c]]:
                    follow[node][places[c]] = len(follow)
                    follow.append([0] * (len(alphabet) + 1))
                    ends.append(-1)
                node = follow[node][places[c]]
            ends[node] = number
        return cls(np.array([ord(c) for c in alphabet], np.uint32), np.array(follow, np.int32), np.array(ends, np.int32), len(pieces))

    def grid(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece numbers by word, end position and piece length (-1: no such piece), and the words' lengths.

        A letter that is no piece gets the number after the last piece.
        """
        lengths = np.array([len(w) for w in words])
        width = int(lengths.max(initial=0))
        letters = np.array(words, dtype=f"<U{max(width, 1)}").view(np.uint32).reshape(len(words), -1)
        code = np.searchsorted(self.alphabet, letters)
        known = np.append(self.alphabet, 0)[code] == letters
        code = np.where(known, code, len(self.alphabet))
        grid = np.full((width, MAX_PIECE, len(words)), -1, np.int32)
        code = np.ascontiguousarray(code.T)
        node = np.ones(code.shape, np.int32)
        for size in range(1, min(MAX_PIECE, width) + 1):
            node = self.follow[node[: width - size + 1], code[size - 1 :]]
            grid[size - 1 :, size - 1] = self.ends[node]
        single = grid[:, 0]
        single[single < 0] = self.count
        return grid, lengths


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities by language; the last row is that of any letter outside the vocabulary."""

    languages: list[str]
    pieces: Pieces
    chances: np.ndarray  # pieces + 1 x languages

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-likelihood of each lower-case word in each language."""
        scores = np.zeros((len(words), len(self.languages)))
        lengths = np.array([len(w) for w in words])
        order = np.argsort(lengths, kind="stable")
        at = 0
        while at < len(order):
            some = order[at : at + _CHUNK]
            # All words of a chunk take as much room as its longest.
            fits = lengths[some] * np.arange(1, len(some) + 1) <= _CHUNK_LETTERS
            some = some[: max(1, int(fits.sum()))]
            at += len(some)
            scores[some] = _forward(*self.pieces.grid([words[i] for i in some]), self.chances)
        return scores


def _forward(grid: np.ndarray, lengths: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Log-likelihoods of words by language: sums over segmentations, scaled at every letter to stay in range."""
    width, _, n = grid.shape
    padded = np.vstack((chances, np.zeros(chances.shape[1])))  # -1 finds the row of zeros
    sums = [np.ones((n, chances.shape[1]))]  # of the last few prefixes, all divided by the same scale
    logs = np.zeros(n)
    total = np.zeros((n, chances.shape[1]))
    for end in range(width):
        reach = sums[-1] * padded[grid[end, 0]]
        for size in range(2, len(sums) + 1):
            reach += sums[-size] * padded[grid[end, size - 1]]
        if end % 8 == 7:
            scale = reach.max(axis=1)
            logs += np.log(scale)
            reach = np.maximum(reach / scale[:, None], 1e-200)
            sums = [s / scale[:, None] for s in sums]
        sums = [*sums, reach][-MAX_PIECE:]
        done = slice(*np.searchsorted(lengths, [end + 1, end + 2]))
        total[done] = np.log(reach[done]) + logs[done, None]
    return total


def _expected_counts(grid: np.ndarray, lengths: np.ndarray, weights: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """How often each piece is used, over all segmentations by their probability; one language."""
    width, _, n = grid.shape
    padded = np.append(chances, 0.0)
    ahead = np.zeros((width + 1, n))
    ahead[0] = 1.0
    behind = np.zeros((width + 1, n))
    for end in range(1, width + 1):
        for size in range(1, min(MAX_PIECE, end) + 1):
            ahead[end] += ahead[end - size] * padded[grid[end - 1, size - 1]]
    whole = ahead[lengths, np.arange(n)]
    behind[lengths, np.arange(n)] = 1.0
    counts = np.zeros(len(padded))
    for end in range(width, 0, -1):
        for size in range(1, min(MAX_PIECE, end) + 1):
            piece = grid[end - 1, size - 1]
            step = padded[piece] * behind[end]
            behind[end - size] += step
            counts += np.bincount(piece % len(padded), ahead[end - size] * step * weights / whole, len(padded))
    return counts[:-1]


def train(counts: dict[str, dict[str, int]], pieces: Iterable[str], rounds: int = 4, longest: int = 24) -> LanguageModel:
    """Learn piece probabilities from word counts by language.

    Words of over ``longest`` letters are left out, and so are pieces with letters that no word has.
    """
    seen = {c for words in counts.values() for word in words for c in word}
    tree = Pieces.of([p for p in pieces if seen.issuperset(p)] or ["a"])
    languages = sorted(counts)
    chances = np.full((tree.count + 1, len(languages)), 1.0 / (tree.count + 1))
    for k, language in enumerate(languages):
        words = sorted((w for w in counts[language] if len(w) <= longest), key=lambda w: (len(w), w))
        weights = np.array([counts[language][w] for w in words], float)
        grids = [
            (*tree.grid(words[at : at + _CHUNK]), weights[at : at + _CHUNK]) for at in range(0, len(words), _CHUNK)
        ]
        for _ in range(rounds):
            used = sum((_expected_counts(*g, chances[:, k]) for g in grids), np.zeros(tree.count + 1)) + 0.01
            chances[:, k] = used / used.sum()
    return LanguageModel(languages, tree, chances)


def fit_language_model(
    labelled: DataFrame, row_id: str, text: str, language: str, pieces: list[str], per_language: int = 300, max_words: int = 50_000
) -> LanguageModel:
    """Train on up to ``per_language`` texts of each language, and their ``max_words`` commonest words.

    Texts are taken by the lowest hash of their id, so reruns train on the same ones. Rows
    with a null id, text or language are left out.
    """
    rows = labelled.select(F.col(row_id).alias("id"), F.col(text).alias("text"), F.col(language).alias("lang"))
    rows = rows.where("id IS NOT NULL AND lang IS NOT NULL AND text IS NOT NULL")
    order = [F.xxhash64("id"), F.col("id")]
    chosen = top_n_per_group(rows.select("id", "lang").distinct(), ["lang"], order, per_language).select("id", "lang")
    words = rows.join(chosen, ["id", "lang"]).select(
        "lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))).alias("word")
    )
    counted = top_n_per_group(words.groupBy("lang", "word").count(), ["lang"], [F.desc("count"), F.col("word")], max_words)
    counts: dict[str, dict[str, int]] = {}
    for row in counted.select("lang", "word", "count").toPandas().itertuples(index=False):
        counts.setdefault(row[0], {})[row[1]] = row[2]
    return train(counts, pieces)


def identify(texts: list[str | None], model: LanguageModel) -> pd.DataFrame:
    """``language`` and ``score`` of each text, as described at ``language_of``."""
    found = []
    for group in groups(texts, _GROUP_CHARS):
        words = pc.ascii_split_whitespace(pc.utf8_lower(pa.array(group, pa.large_string())))
        coded = words.flatten().dictionary_encode()
        parts = [_LETTERS.findall(w) for w in coded.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        distinct = pd.factorize(np.array([p for some in parts for p in some], object))
        scores = np.zeros((len(parts), len(model.languages)))
        if len(distinct[1]) and len(model.languages):
            np.add.at(scores, np.repeat(np.arange(len(parts)), sizes), model.word_scores(distinct[1].tolist())[distinct[0]])
        codes = coded.indices.to_numpy(zero_copy_only=False)
        letters = np.concatenate(([0], np.cumsum(sizes[codes] > 0)))
        sums = np.vstack((np.zeros(scores.shape[1]), np.cumsum(scores[codes], axis=0)))
        offsets = words.offsets.to_numpy()
        total = sums[offsets[1:]] - sums[offsets[:-1]]
        has_letters = letters[offsets[1:]] > letters[offsets[:-1]]
        if not model.languages:
            found.append(pd.DataFrame({"language": [UNKNOWN] * len(group), "score": 0.0}))
            continue
        best = total.argmax(axis=1)
        share = 1 / np.exp(np.clip(total - total.max(axis=1, keepdims=True), -700, 0)).sum(axis=1)
        found.append(
            pd.DataFrame({"language": np.where(has_letters, np.array(model.languages, object)[best], UNKNOWN), "score": np.where(has_letters, share, 0.0)})
        )
    return pd.concat(found, ignore_index=True) if found else pd.DataFrame({"language": [], "score": []})


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of the likeliest ``language`` of a text and its probability among the learned ones as ``score``.

    Texts that are null or have no letter get ``und`` and score 0. Languages count as equally common.
    """

    @F.pandas_udf("language string, score double")
    def identified(texts: pd.Series) -> pd.DataFrame:
        return identify(texts.tolist(), model)

    return identified(text)
