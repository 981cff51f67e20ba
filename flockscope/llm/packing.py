"""Pack tokenised documents into training sequences of a fixed length with little padding.

Documents are dealt out at random. Every task takes them in groups, cuts each
document into pieces that fit a sequence, and places the pieces of a group,
longest first, each into the first sequence with room for it. A tournament tree
over the sequences' free space finds that sequence in a logarithmic number of steps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flockscope.llm.text_batch import groups

#: Bytes of text dealt to one task on average, where each document counts some bytes more than its text.
TASK_BYTES, DOCUMENT_BYTES = 1 << 25, 100
#: Documents taken from an Arrow batch at a time.
_SLICE = 500
#: Characters of text packed as one group; a longer document forms a group of its own.
GROUP_CHARS = 1 << 21
#: Parts of words whose token ids a task keeps before it lets go of those that it hasn't met lately.
KEPT_WORDS = 150_000
_TOGETHER = 4000

_SPACE, _LETTER, _DIGIT, _MARK, _OTHER = range(5)
_KINDS = np.full(256, _OTHER, np.uint8)
for _kind, _characters in (
    (_SPACE, b"\t\n\x0b\x0c\r "),
    (_LETTER, b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    (_DIGIT, b"0123456789"),
    (_MARK, b".,;:!?*#&%$()[]{}=+-_/\\\"@~^`"),
):
    _KINDS[list(_characters)] = _kind


class WordEncoder:
    """Token ids of many texts, encoding every distinct part of a word once.

    For tokenizers that ignore case, split words at least where plain letters, digits and marks meet
    (each digit on its own), and end each part with a token marked ``</w>``.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        #: Parts met lately, and those met before them: a part that keeps occurring moves on, all others go in time.
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        #: Whether each token ends a word.
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _learn_letters(self, words: list[str]) -> None:
        """Encode words of letters as one text, which costs half as much; each has one token that ends a word."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends = ((np.flatnonzero(self.last[ids]) + 1) * 4).tolist()
        if len(ends) != len(words):  # lower-casing or composing letters gave one of them another part
            self._learn_each(words)
            return
        data = ids.tobytes()
        for word, start, end in zip(words, [0, *ends[:-1]], ends, strict=True):
            self.known[word] = data[start:end]

    def _learn_each(self, words: list[str]) -> None:
        for word, encoded in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False), strict=True):
            self.known[word] = np.array(encoded.ids, "<u4").tobytes()

    def _look_up(self, parts: list[str]) -> list[bytes]:
        """Token ids of some distinct parts."""
        if len(self.known) > KEPT_WORDS:
            self.before, self.known = self.known, {}
        new = []
        for part in parts:
            if part not in self.known:
                if (ids := self.before.get(part)) is None:
                    new.append(part)
                else:
                    self.known[part] = ids
        letters = [p for p in new if p.isalpha()]
        other = [p for p in new if not p.isalpha()]
        for learn, some in ((self._learn_letters, letters), (self._learn_each, other)):
            for at in range(0, len(some), _TOGETHER):
                learn(some[at : at + _TOGETHER])
        return [self.known[p] for p in parts]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text, the same as if the tokenizer had seen it whole."""
        parts, bounds = _word_parts(texts)
        parts = parts.dictionary_encode()
        ids = self._look_up(parts.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        table = np.frombuffer(b"".join(ids), "<u4")
        codes = parts.indices.to_numpy(zero_copy_only=False)
        lengths = sizes[codes]
        ends = np.cumsum(lengths)
        first = (np.cumsum(sizes) - sizes)[codes]
        flat = table[np.repeat(first - (ends - lengths), lengths) + np.arange(int(lengths.sum()))]
        bounds = np.concatenate(([0], ends))[bounds]
        return [flat[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]


def _word_parts(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, cut between plain letters, digits and marks, and the first part of each text.

    Apostrophes and the signs of special tokens are never cut off: what they mean depends on what is next to them.
    """
    encoded = [text.encode("utf-8", "replace") for text in texts]
    joined = b"\n".join(encoded)
    if b"<|" not in joined:  # special tokens are told apart by case
        joined = joined.lower()
    kind = _KINDS[np.frombuffer(joined, np.uint8)]
    before = np.concatenate((np.zeros(min(1, len(kind)), np.uint8), kind[:-1]))
    inside = kind != _SPACE
    cut = (before == _SPACE) | ((before < _OTHER) & (kind < _OTHER) & ((kind != before) | (kind == _DIGIT)))
    starts = np.flatnonzero(inside & cut)
    letters = np.frombuffer(joined, np.uint8)[inside]
    offsets = np.append((np.cumsum(inside) - 1)[starts], len(letters)).astype(np.int64)
    parts = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    ends = np.cumsum([len(text) + 1 for text in encoded])
    return parts, np.concatenate(([0], np.searchsorted(starts, ends)))


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per worker process, so that later tasks find its words."""
    return WordEncoder(tokenizer_json)


def first_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin and offset of each item, placed from the longest to the shortest into the first bin with room."""
    width = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * width)  # room[1] is the root; each node has the most room below it
    bins, offsets = [0] * len(lengths), [0] * len(lengths)
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        need, node = lengths[item], 1
        while node < width:
            node *= 2
            if room[node] < need:
                node += 1
        bins[item], offsets[item] = node - width, capacity - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack(documents: DataFrame, row_id: str, text: str, tokenizer_json: str, length: int = 2048, end_id: int = 1, seed: int = 7) -> DataFrame:
    """One row per piece of a document and the place of that piece in a sequence.

    Columns: ``row_id``; ``start``, the document's tokens before the piece;
    ``length``; ``token_ids``, little-endian unsigned 32-bit ids; ``document_tokens``;
    ``sequence_id``; and ``offset``, the piece's place there. Every document ends with
    ``end_id``, so null and empty texts have one token. Repeated rows and rows with a
    null id are packed like others; other columns are ignored. ``tokenizer_json`` is
    the content of a tokenizer file, so executors need no file of their own.
    """
    spark = documents.sparkSession
    content = spark.sparkContext.broadcast(tokenizer_json)
    rows = documents.select(F.col(row_id).alias("id"), F.col(text).alias("text"))
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + DOCUMENT_BYTES).cast("bigint")
    tasks = -(-(rows.agg(size).first()[0] or 0) // TASK_BYTES)
    dealt = rows.repartition(max(1, tasks)).sortWithinPartitions(F.xxhash64(F.lit(seed), "id", "text"))

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(content.value)
        sequence = TaskContext.get().partitionId() << 33
        for ids, texts in _document_groups(batches):
            tokens = [np.append(t, np.uint32(end_id)).astype("<u4") for t in encoder.encode(texts)]
            sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
            pieces = -(-sizes // length)
            document = np.repeat(np.arange(len(tokens)), pieces)
            start = (np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
            lengths = np.minimum(sizes[document] - start, length)
            bins, offsets = first_fit(lengths.tolist(), length)
            cut = zip(document.tolist(), start.tolist(), (start + lengths).tolist(), strict=True)
            token_ids = pa.array([tokens[d][a:b].tobytes() for d, a, b in cut], pa.binary())
            numbers = [start, lengths, token_ids, sizes[document], sequence + np.array(bins, np.int64), np.array(offsets, np.int64)]
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(document)), *map(pa.array, numbers)], names=schema.names)
            sequence += max(bins) + 1

    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType)])
    for name in ("start", "length", "token_ids", "document_tokens", "sequence_id", "offset"):
        schema.add(name, T.BinaryType() if name == "token_ids" else T.LongType())
    return dealt.mapInArrow(packed, schema).withColumnRenamed("id", row_id)


def _document_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts of consecutive documents, across batches, in groups of about ``GROUP_CHARS`` characters."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for part in (batch.slice(at, _SLICE) for at in range(0, len(batch), _SLICE)):
            at = 0
            for group in groups(part["text"].to_pylist(), GROUP_CHARS):
                ids.append(part["id"].slice(at, len(group)))
                texts += group
                at += len(group)
                size += sum(map(len, group))
                if size >= GROUP_CHARS:
                    yield pa.concat_arrays(ids), texts
                    ids, texts, size = [], [], 0
    if texts:
        yield pa.concat_arrays(ids), texts
