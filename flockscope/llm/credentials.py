"""Find credentials in text: fixed patterns, and strings that neither code nor context explains.

Three kinds of spans come from patterns: ``assign`` (a value assigned to a name
such as ``password``), ``access`` (cloud access key ids) and ``hex`` (long runs of
hexadecimal digits). A fourth kind, ``novel``, comes from compression. Wherever a
sensitive word stands close before a string of letters and digits, a Zstandard
compressor primed with common code identifiers compresses the surrounding text
with and without that string. Identifiers and repeated values add few bytes;
a string that adds nearly a byte per character is new information, as keys are.
What follows a credential closely is examined too, so that keys of many lines and
tokens of several parts are found to their end.
"""

from __future__ import annotations

import builtins
import http.client
import keyword
import os
import re
import string
import sys
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")
SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")

#: Words that announce a credential.
SENSITIVE = ("password", "passwd", "passphrase", "secret", "token", "api_key", "apikey", "api key", "credential", "private key", "bearer", "access key", "auth")
_SENSITIVE = re.compile("|".join(map(re.escape, SENSITIVE)), re.IGNORECASE | re.ASCII)
_RUN = re.compile(r"[A-Za-z0-9+/_=~-]+")
_JOINT = re.compile(r"\.|\r?\n|(?:\\r)?\\n")  # between the parts of a token or the lines of a key, quoted or not
_KEY_END = re.compile(r"(?:\s|\\[nr])*-----END ")
#: Identifiers that appear in much code prime the compressor: Python's own names, then idioms of configuration files.
IDENTIFIERS = " ".join(
    sorted({*keyword.kwlist, *sys.stdlib_module_names, *(name for module in (builtins, os, string, http.client) for name in dir(module))})
) + (
    " "
    "import return function const static public private class string boolean integer undefined null true false "
    "self this args kwargs config settings environment process.env os.environ getenv session request response "
    "username user_id client_id client_secret access_token refresh_token id_token token_type expires_in api_key "
    "API_KEY_V2 password_hash hash_password reset_password secret_key private_key public_key authorization Bearer "
    "credentials_provider connection_string database_url localhost:8080 127.0.0.1 http:// https:// example.com "
    "sha256 md5 base64 utf-8 uuid4 x-api-key Content-Type application/json version 1.0.0 v1 v2 2020-01-01 0123456789"
)
REACH = 40  # characters between a sensitive word, or a credential, and the string it announces
CONTEXT = 256  # characters of surrounding text on either side
PIECE = 6  # characters that a repeated value has in common with an earlier one


def find_spans(text: str | None, min_length: int = 12, min_novelty: float = 0.8) -> list[tuple[str, int, int]]:
    """Spans ``(kind, start, end)`` of a text in code points, by start and then kind; a null text has none."""
    if not text:
        return []
    lower = text.lower()
    spans = []
    if any(name in lower for name in _NAMES):
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if any(word in lower for word in SENSITIVE):
        spans += [("novel", a, b) for a, b in _novel(text, spans, min_length, min_novelty)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _novel(text: str, known: list[tuple[str, int, int]], min_length: int, min_novelty: float) -> list[tuple[int, int]]:
    compressor = _compressor()
    taken = sorted((a, b) for _, a, b in known)
    found, examined, k = [], 0, 0
    unsure, joined = [], -1  # strings that add little but may belong to the next one, and where that would start
    last = -REACH  # end of the last credential
    for word in _SENSITIVE.finditer(text):
        at, limit = max(word.end(), examined), word.end() + REACH
        while at < limit and (near := _RUN.search(text, at, limit)):
            start, end = near.start(), _RUN.match(text, near.start()).end()
            at = examined = end
            while k < len(taken) and taken[k][1] <= start:
                k += 1
            if start != joined:
                unsure = []
            candidate = text[start:end]
            if k < len(taken) and taken[k][0] < end:
                last, limit = end, end + REACH
                continue
            follows = start - last <= 4 or bool(unsure)
            # The last line of a key can be short.
            sure = follows and _KEY_END.match(text, end)
            if not sure:
                varied = re.search(r"[0-9]", candidate) and re.search(r"[A-Za-z]", candidate)
                next_part = start == last + 1 and text[last] == "."
                if next_part and not varied:  # a part of a token may have no digit, but it mixes capitals and small letters
                    varied = re.search(r"[A-Z]", candidate) and re.search(r"[a-z]", candidate)
                if end - start < min_length or not (varied or follows):
                    continue
            if not sure and varied:
                around = _without_others(text[max(0, start - CONTEXT) : start], candidate, min_length)
                around += _without_others(text[end : end + CONTEXT], candidate, min_length)
                # The next part of a token only has to add the bits that its letters and digits hold.
                bar = 0.75 * min_novelty if next_part else min_novelty
                sure = _added_bytes(compressor, around, candidate) >= bar * len(candidate)
            if sure:
                found += [*unsure, (start, end)]
                unsure, last, limit = [], end, end + REACH
            elif joint := _JOINT.match(text, end):
                unsure.append((start, end))
                joined = joint.end()
                limit = max(limit, joined + 1)
    return found


def _without_others(context: str, candidate: str, min_length: int) -> str:
    """The context without the candidate's own copies, and without strings like it unless they repeat a part of it.

    A key that stands twice is no less a key. Other such strings, as the other lines of a key, would only teach the compressor their alphabet.
    """
    pieces = {candidate[i : i + PIECE] for i in range(len(candidate) - PIECE + 1)}

    def kept(run: re.Match) -> str:
        other = run[0]
        if other == candidate:
            return ""
        if len(other) < min_length or not (re.search(r"[0-9]", other) and re.search(r"[A-Za-z]", other)):
            return other
        return other if any(other[i : i + PIECE] in pieces for i in range(len(other) - PIECE + 1)) else ""

    return _RUN.sub(kept, context)


@lru_cache(maxsize=1)
def _compressor() -> zstandard.ZstdCompressor:
    primed = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=9, dict_data=primed, write_content_size=False)


def _added_bytes(compressor: zstandard.ZstdCompressor, around: str, candidate: str) -> int:
    """Compressed bytes that a string adds to the text around it."""
    without = around.encode("utf-8", "replace")
    return len(compressor.compress(without + candidate.encode())) - len(compressor.compress(without))


def secret_spans(text: Column, min_length: int = 12, min_novelty: float = 0.8) -> Column:
    """All spans of a text column as an array of ``(kind, start, end)``, empty for null and clean texts.

    ``novel`` strings have at least ``min_length`` characters, letters and digits among them, and add
    at least ``min_novelty`` compressed bytes per character.
    """

    @F.pandas_udf(SPANS_TYPE)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([find_spans(t, min_length, min_novelty) for t in texts])

    return spans(text)


def redact(text: str, spans: list, mark: str = "[redacted]") -> str:
    """The text with every stretch that spans cover replaced by ``mark``."""
    parts, at = [], 0
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redacted(text: Column, spans: Column, mark: str = "[redacted]") -> Column:
    """A text column without its secrets; texts without spans, null ones included, stay as they are."""

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([redact(t, s, mark) if t and s is not None and len(s) else t for t, s in zip(texts, found, strict=True)])

    return cleaned(text, spans)


def without_secrets(text: Column, min_length: int = 12, min_novelty: float = 0.8, mark: str = "[redacted]") -> Column:
    """``redacted`` with the text's own ``secret_spans``, found and replaced in one pass through Python."""

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        found = ([{"start": a, "end": b} for _, a, b in find_spans(t, min_length, min_novelty)] for t in texts)
        return pd.Series([redact(t, spans, mark) if spans else t for t, spans in zip(texts, found, strict=True)], dtype=object)

    return cleaned(text)
