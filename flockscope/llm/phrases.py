"""Phrases whose words occur together more often than chance: exact counts, scores and a ranking per language.

Phrases are counted length by length. A phrase can only be frequent if both phrases left by taking off
its first or last word are, so every length counts only what the last one lets through. What it lets
through is kept as a bit table of fixed size; a false hit there costs some counting, never a wrong result.

Each task counts in a trie over word numbers whose leaves are hash tables. A leaf that grows too large
bursts into one leaf per next word. When the trie is full, its largest subtrees leave it as sorted runs,
which Spark brings together by the first words of their phrases and adds up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockscope.llm.text_batch import groups
from flockscope.llm.word_hashes import word_bounds, word_hashes
from flockscope.operators.ranking import top_n_per_group
from flockscope.session import fresh_dir

#: Phrases in a leaf before it bursts, and in the whole trie of a task before subtrees leave it.
LEAF_PHRASES, TRIE_PHRASES = 4096, 1_000_000
#: Phrases that wait until they are counted together, and that leave the trie together.
WAITING_PHRASES, RUN_PHRASES = 1_000_000, 1 << 17
#: Different words that a task numbers before it starts anew.
TASK_WORDS = 1_000_000
#: The table of frequent phrases has two to this power bits: 8 MB.
FILTER_BITS = 26
_GROUP_CHARS = 1 << 21
_COUNTS = "lang string, phrase string, count bigint"
_RUNS = "lang string, prefix string, last string, counts array<int>"

_random = np.random.default_rng(13)
_PLACES = _random.integers(1 << 63, size=16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + _PIECE_ENDS, b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(_PIECE_ENDS))


class PhraseTrie:
    """Counts of phrases of one length, given as rows of word numbers."""

    def __init__(self, width: int) -> None:
        self.width = width
        self.counts: Counter[bytes] | None = Counter()
        self.children: dict[int, PhraseTrie] = {}
        self.size = 0

    def add(self, phrases: np.ndarray, times: np.ndarray | None = None) -> None:
        """Count each row once, or as often as ``times`` says."""
        if self.counts is None:
            self._add_below(phrases, times)
            return
        keys = np.ascontiguousarray(phrases, ">u4").view(f"V{4 * self.width}").ravel().tolist()
        self.counts.update(keys if times is None else dict(zip(keys, times.tolist(), strict=True)))
        self.size = len(self.counts)
        if self.size > LEAF_PHRASES and self.width > 1:
            phrases, times = self._leaf_rows()
            self.counts, self.size = None, 0
            self._add_below(phrases, times)

    def _add_below(self, phrases: np.ndarray, times: np.ndarray | None) -> None:
        order = np.argsort(phrases[:, 0], kind="stable")
        phrases, times = phrases[order], None if times is None else times[order]
        starts = np.flatnonzero(np.diff(phrases[:, 0], prepend=-1))
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(phrases)], strict=True):
            word = int(phrases[start, 0])
            child = self.children.get(word) or self.children.setdefault(word, PhraseTrie(self.width - 1))
            self.size -= child.size
            child.add(phrases[start:end, 1:], None if times is None else times[start:end])
            self.size += child.size

    def _leaf_rows(self) -> tuple[np.ndarray, np.ndarray]:
        keys = sorted(self.counts)
        rows = np.frombuffer(b"".join(keys), ">u4").reshape(-1, self.width).astype(np.int64)
        return rows, np.fromiter(map(self.counts.__getitem__, keys), np.int64, len(keys))

    def rows(self) -> tuple[np.ndarray, np.ndarray]:
        """All phrases in the order of their word numbers, and their counts."""
        if self.counts is not None:
            return self._leaf_rows()
        parts = [(word, *self.children[word].rows()) for word in sorted(self.children)]
        below = np.concatenate([rows for _, rows, _ in parts])
        first = np.repeat([word for word, _, _ in parts], [len(rows) for _, rows, _ in parts])
        return np.column_stack([first, below]), np.concatenate([times for _, _, times in parts])

    def spill(self, keep: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Take out the largest subtrees, one sorted run each, until at most ``keep`` phrases are left."""
        if self.counts is not None:
            if self.size > keep:
                yield self.rows()
                self.counts, self.size = Counter(), 0
            return
        for word in sorted(self.children, key=lambda w: -self.children[w].size):
            if self.size <= keep:
                break
            child = self.children.pop(word)
            self.size -= child.size
            rows, times = child.rows()
            yield np.column_stack([np.full(len(rows), word), rows]), times


def _together(subtrees: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Small subtrees joined into runs of about ``RUN_PHRASES`` phrases."""
    some, size = [], 0
    for subtree in subtrees:
        some.append(subtree)
        size += len(subtree[1])
        if size >= RUN_PHRASES:
            yield tuple(map(np.concatenate, zip(*some, strict=True)))
            some, size = [], 0
    if some:
        yield tuple(map(np.concatenate, zip(*some, strict=True)))


def _run(rows: np.ndarray, times: np.ndarray, langs: pa.Array, words: pa.Array) -> pa.RecordBatch:
    """A sorted run with one row for all phrases that differ only in their last word; a single word is its own prefix."""
    width = rows.shape[1]
    prefix = rows[:, : max(1, width - 1)]
    starts = np.flatnonzero(np.concatenate(([True], (prefix[1:] != prefix[:-1]).any(axis=1))))
    offsets = pa.array(np.append(starts, len(rows)), pa.int32())
    spelled = pc.binary_join_element_wise(*[words.take(pa.array(column)) for column in prefix[starts].T], " ")
    last = words.take(pa.array(rows[:, -1])) if width > 1 else pa.array([""]).take(pa.array(np.zeros(len(rows), np.int64)))
    columns = [
        langs.take(pa.array(rows[starts, 0])),
        spelled,
        pc.binary_join(pa.ListArray.from_arrays(offsets, last), "\n"),
        pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32())),
    ]
    return pa.RecordBatch.from_arrays(columns, ["lang", "prefix", "last", "counts"])


class PhraseFilter:
    """A bit table of phrases; never misses one that was put in."""

    def __init__(self, bits: np.ndarray) -> None:
        self.bits = bits

    def has(self, slots: np.ndarray) -> np.ndarray:
        return (self.bits[slots >> 6] >> (slots & 63).astype(np.uint64)) & np.uint64(1) == 1


def _lang_hash(lang: str) -> int:
    return xxhash.xxh64_intdigest(lang)


def _slots(hashes: np.ndarray, width: int) -> np.ndarray:
    """The place in the bit table of the phrase that starts at each word; phrases run over the end of the array."""
    mixed = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for k in range(width):
        mixed += hashes[k : len(mixed) + k] * _PLACES[k]
    mixed ^= mixed >> np.uint64(29)
    return ((mixed * _PLACES[-1]) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


class PhraseCounter:
    """Counts the phrases of ``width`` words in the texts of one task."""

    def __init__(self, width: int, shorter: PhraseFilter | None) -> None:
        self.width, self.shorter = width, shorter
        self._start()

    def _start(self) -> None:
        self.trie = PhraseTrie(self.width)
        self.numbers: dict[tuple[str, str], int] = {}
        self.waiting: list[np.ndarray] = []
        self.waiting_phrases = 0

    def _flush(self) -> None:
        if self.waiting:
            self.trie.add(np.concatenate(self.waiting))
            self.waiting, self.waiting_phrases = [], 0

    def add(self, texts: list[str], langs: list[str]) -> None:
        """Count the phrases of some texts, each within its pieces between punctuation marks and line ends."""
        encoded = [text.encode("utf-8", "replace") for text in texts]
        joined = b"\n".join(encoded).translate(_PLAIN)
        data = np.frombuffer(joined, np.uint8)
        starts, ends = word_bounds((data == 32) | (data == 10))
        if len(starts) < self.width:
            return
        piece = np.cumsum(data == 10)[starts]
        kinds = {lang: i for i, lang in enumerate(dict.fromkeys(langs))}
        owner = np.searchsorted(np.cumsum([len(text) + 1 for text in encoded]), starts, "right")
        lang = np.fromiter((kinds[x] for x in langs), np.int64, len(langs))[owner]
        whole = piece[: len(piece) - self.width + 1] == piece[self.width - 1 :]
        if self.shorter is not None:
            hashes = word_hashes(data, starts, ends) + np.fromiter(map(_lang_hash, kinds), np.uint64, len(kinds))[lang]
            known = self.shorter.has(_slots(hashes, self.width - 1))
            whole &= known[:-1] & known[1:]
        at = np.flatnonzero(whole)
        if not len(at):
            return
        places = at[:, None] + np.arange(self.width)
        used, places = np.unique(places, return_inverse=True)
        spelled = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pa.array([joined], pa.large_binary()).cast(pa.large_string()))).flatten()
        words = spelled.take(pa.array(used)).dictionary_encode()
        codes = words.indices.to_numpy(zero_copy_only=False).astype(np.int64) * len(kinds) + lang[used]
        different, codes = np.unique(codes, return_inverse=True)
        names, spelled = list(kinds), words.dictionary.to_numpy(zero_copy_only=False).tolist()
        pairs = [(names[c % len(kinds)], spelled[c // len(kinds)]) for c in different.tolist()]
        number = np.array([self.numbers.setdefault(pair, len(self.numbers)) for pair in pairs])
        self.waiting.append(number.astype(np.int32)[codes][places.reshape(-1, self.width)])
        self.waiting_phrases += len(at)
        if self.waiting_phrases > WAITING_PHRASES:  # a trie takes many phrases at once far faster than a few
            self._flush()

    def runs(self, last: bool = False) -> Iterator[pa.RecordBatch]:
        """What must leave the trie now: subtrees if it is full, and everything at the end."""
        anew = last or len(self.numbers) > TASK_WORDS
        if not anew and self.trie.size <= TRIE_PHRASES:
            return
        self._flush()
        langs, words = (pa.array([pair[i] for pair in self.numbers], pa.string()) for i in (0, 1))
        for rows, times in _together(self.trie.spill(0 if anew else TRIE_PHRASES // 2)):
            for at in range(0, len(rows), RUN_PHRASES):
                yield _run(rows[at : at + RUN_PHRASES], times[at : at + RUN_PHRASES], langs, words)
        if anew:
            self._start()


def phrase_counts(texts: DataFrame, width: int, shorter: PhraseFilter | None = None) -> DataFrame:
    """``(lang, phrase, count)`` of all phrases of ``width`` words in a table ``(text, lang)``.

    With ``shorter``, a phrase counts only if both its parts of one word less are in that filter.
    """
    known = texts.sparkSession.sparkContext.broadcast(shorter)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PhraseCounter(width, known.value)
        for batch in batches:
            for part in (batch.slice(at, 500) for at in range(0, len(batch), 500)):
                langs, at = part["lang"].to_pylist(), 0
                for group in groups(part["text"].to_pylist(), _GROUP_CHARS):
                    counter.add(group, langs[at : at + len(group)])
                    at += len(group)
                    yield from counter.runs()
        yield from counter.runs(last=True)

    runs = texts.select("text", "lang").mapInArrow(counted, _RUNS)
    # All runs of one prefix meet in one partition. A run holds a last word once, however frequent the prefix is.
    phrases = runs.repartition("lang", "prefix").select("lang", "prefix", F.explode(F.arrays_zip(F.split("last", "\n").alias("last"), "counts")).alias("of"))
    merged = phrases.groupBy("lang", "prefix", F.col("of.last").alias("last")).agg(F.sum("of.counts").alias("count"))
    return merged.select("lang", F.concat_ws(" ", "prefix", F.nullif("last", F.lit(""))).alias("phrase"), "count")


def filter_of(phrases: DataFrame, width: int) -> PhraseFilter:
    """The bit table of a table ``(lang, phrase)``; at most one row per 64 bits reaches the driver."""

    @F.pandas_udf("bigint")
    def slot(lang: pd.Series, phrase: pd.Series) -> pd.Series:
        data = np.frombuffer(" ".join(phrase).encode(), np.uint8)
        hashes = word_hashes(data, *word_bounds(data == 32)) + np.repeat(np.fromiter(map(_lang_hash, lang), np.uint64, len(lang)), width)
        return pd.Series(_slots(hashes, width)[::width])

    slots = phrases.select(slot("lang", "phrase").alias("slot"))
    rows = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy().astype(np.int64).view(np.uint64)
    return PhraseFilter(bits)


def collocations(documents: DataFrame, text: str, lang: str, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of two to ``longest`` words of each language.

    Only phrases that occur ``least`` times or more (``a``) take part. ``n`` counts the language's words. Each
    cut of a phrase into two parts, which occur ``l`` and ``r`` times, gives the score 1000 * a * n / (l * r),
    rounded down; the lowest counts, and the shortest first part if several do. A phrase that occurs only inside
    one longer phrase is left out. Null and empty texts have no words, a null language is ``und``, repeated rows
    count each time, and other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(text).alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"))
    path = fresh_dir(spark, "phrase-counts")
    shorter = None
    for width in range(1, longest + 1):
        counts = phrase_counts(texts, width, shorter)
        (counts if width == 1 else counts.where(F.col("count") >= least)).write.parquet(f"{path}/words={width}")
        if width < longest:
            frequent = spark.read.parquet(f"{path}/words={width}").where(F.col("count") >= least)
            shorter = filter_of(frequent, width)
    stored = spark.read.schema(f"{_COUNTS}, words int").parquet(path)
    sizes = stored.where("words = 1").groupBy("lang").agg(F.sum("count").alias("n"))
    frequent = stored.where(F.col("count") >= least)
    return top_n_per_group(_scored(frequent, sizes), ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top).select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


def _scored(frequent: DataFrame, sizes: DataFrame) -> DataFrame:
    """Candidates that no longer phrase covers, with the cut that gives the lowest score."""
    spelled = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(spelled, start, length), " ")
    longer = frequent.where("words > 2").select(
        "lang", F.col("count").alias("covered"), F.explode(F.array(part(F.lit(1), F.col("words") - 1), part(F.lit(2), F.col("words") - 1))).alias("phrase")
    )
    longer = longer.groupBy("lang", "phrase").agg(F.max("covered").alias("covered"))
    free = frequent.where("words > 1").join(longer, ["lang", "phrase"], "left").where("covered IS NULL OR covered < count")

    cuts = free.select("lang", "phrase", F.col("count").alias("a"), "words", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    cuts = cuts.select("*", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("rest"))
    counted = lambda name, count: frequent.select("lang", F.col("phrase").alias(name), F.col("count").alias(count))
    cuts = cuts.join(counted("first", "l"), ["lang", "first"]).join(counted("rest", "r"), ["lang", "rest"]).join(sizes, "lang")
    wide: dict[str, Column] = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "n", "l", "r")}
    cuts = cuts.withColumns({"above": wide["a"] * wide["n"] * F.lit(1000), "below": wide["l"] * wide["r"]})
    cut = F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "a", "n").agg(cut).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
