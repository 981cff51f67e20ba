"""Words, lines and character classes of a group of texts as flat NumPy arrays.

Tasks look at many texts at a time: one pass over the bytes classifies every
character, and Arrow splits and numbers the words, so no Python code runs per
word. Words are runs of characters other than ASCII white space; lines end at
line feeds. A null text has no words, and counts as one empty line.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Characters of text looked at together; a longer text forms a group of its own.
GROUP_CHARS = 1 << 20

SPACE, SYMBOL, UPPER, DIGIT, MARK, STOP, INNER, OTHER = range(8)


def _classes() -> np.ndarray:
    table = np.full(256, OTHER, np.uint8)
    for group, characters in (
        (SPACE, b" \t\n\x0b\x0c\r"),
        (SYMBOL, b"#*$%&|<>"),
        (UPPER, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        (DIGIT, b"0123456789"),
        (MARK, b"!?@+=_~^\\/{}[]"),
        (STOP, b".,;:"),
    ):
        table[list(characters)] = group
    table[0x80:0xC0] = INNER  # second and later bytes of a character
    return table


_CLASS = _classes()


def groups(texts: Sequence[str | None], most: int = GROUP_CHARS) -> Iterator[list[str]]:
    """Consecutive texts in groups of about ``most`` characters; nulls become empty texts."""
    group, size = [], 0
    for text in texts:
        text = text or ""
        if group and size + len(text) > most:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


class TextBatch:
    """The flat arrays of one group of texts."""

    def __init__(self, texts: list[str]) -> None:
        joined = "\n".join(texts).encode("utf-8", "replace")
        data = np.frombuffer(joined + b"\n", np.uint8)
        kinds = _CLASS[data]
        breaks = np.flatnonzero(data == 10)
        self.texts = len(texts)
        #: Lines of each text, the text of each line, and the first line of each text.
        self.text_lines = np.fromiter((t.count("\n") + 1 for t in texts), np.int64, len(texts))
        self.line_text = np.repeat(np.arange(len(texts)), self.text_lines)
        self.first_line = np.cumsum(self.text_lines) - self.text_lines
        line_starts = np.concatenate(([0], breaks[:-1] + 1))
        #: Characters of each class in each line, its line feed included under SPACE.
        self.line_kinds = np.stack([np.add.reduceat((kinds == k).astype(np.int64), line_starts) for k in range(8)], axis=1)
        self.last_kind = kinds[np.maximum(breaks - 1, 0)]

        spaces = kinds == SPACE
        word_starts = np.flatnonzero(~spaces & np.concatenate(([True], spaces[:-1])))
        #: The line and text of each word, and a number that equal words share.
        self.word_line = np.searchsorted(breaks, word_starts)
        self.word_text = self.line_text[self.word_line]
        words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pa.array([joined], pa.large_binary()).cast(pa.large_string())))
        codes = words.flatten().dictionary_encode()
        self.codes = codes.indices.to_numpy(zero_copy_only=False).astype(np.int64)[: len(word_starts)]
        self.distinct = len(codes.dictionary)
        self.text_words = np.bincount(self.word_text, minlength=self.texts)
        self.line_words = np.bincount(self.word_line, minlength=len(breaks))
        self.word_ends = np.cumsum(self.text_words)

    def per_text(self, line_values: np.ndarray) -> np.ndarray:
        """Sums of a value per line over each text."""
        return np.add.reduceat(line_values, self.first_line)

    @property
    def line_chars(self) -> np.ndarray:
        """Characters in the words of each line."""
        return self.line_kinds[:, [SYMBOL, UPPER, DIGIT, MARK, STOP, OTHER]].sum(axis=1)

    def repeated_lines(self, texts: list[str]) -> np.ndarray:
        """Whether each line has a word and equals an earlier line of its text."""
        repeated = np.zeros(len(self.line_text), bool)
        has_word = self.line_words > 0
        for text, start in zip(texts, self.first_line.tolist(), strict=True):
            lines = text.split("\n")
            if len(lines) > 1 and len(set(lines)) < len(lines):
                seen = set()
                for i, line in enumerate(lines, start):
                    repeated[i] = line in seen
                    seen.add(line)
        return repeated & has_word

    def repeated_words(self, width: int = 3) -> np.ndarray:
        """Words of each text that lie in a window of ``width`` words found twice or more in that text."""
        counts = np.zeros(self.texts, np.int64)
        for i, (end, n) in enumerate(zip(self.word_ends.tolist(), self.text_words.tolist(), strict=True)):
            if n <= width:
                continue
            codes = self.codes[end - n : end]
            keys = codes[: n - width + 1]
            for k in range(1, width):
                if k > 1 and self.distinct >= 1 << 21:
                    keys = np.unique(keys, return_inverse=True)[1]  # keeps the product below 64 bits
                keys = keys * self.distinct + codes[k : n - width + 1 + k]
            _, window, found = np.unique(keys, return_inverse=True, return_counts=True)
            twice = found[window] > 1
            if twice.any():
                covered = np.zeros(n, bool)
                for k in range(width):
                    covered[k : n - width + 1 + k] |= twice
                counts[i] = covered.sum()
        return counts
