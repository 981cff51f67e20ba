"""MinHash fingerprints, texts with moved middles and phrase scores against plain versions of the same definitions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from flockscope.llm import fill_middle, minhash, phrases, queries
from flockscope.llm.rows import with_next

WORD = re.compile("[^\x20\x09-\x0d]+")
ODD_TEXTS = [None, "", " ", "\n", "a", " A\n\n a\n a b\n a b", "x y z x y z", "İK é b c ", "w " * 3000, "🙂 <P 🙂", "q" * 5000 + " <P>", "\tA, b; C\n"]
#: Columns whose names clash with those the operators work with.
SCHEMA = "doc_id bigint, text string, lang string, place string, Number int, phrase string"


def rows(spark, texts, lang=lambda i: "en"):
    return spark.createDataFrame([(i, t, lang(i), "own", 1, "own") for i, t in enumerate(texts)], SCHEMA)


def some_text(rng, n, vocabulary=300):
    return " ".join(f"w{rng.integers(vocabulary)}" for _ in range(n))


def shingles(text):
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def shared(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def test_shingle_hashes_stand_for_shingles():
    texts = [t or "" for t in ODD_TEXTS] + ["l" * 9000 + " b", "b " + "l" * 9000]
    hashes, counts = minhash.shingle_hashes(texts)
    ends = np.cumsum(counts)
    for text, start, end in zip(texts, ends - counts, ends, strict=True):
        assert len(set(hashes[start:end].tolist())) == len(shingles(text))
        assert (minhash.shingle_hashes([text])[0] == hashes[start:end]).all()
    assert minhash.similar("a b c d e f", "a b c d e g") == shared("a b c d e f", "a b c d e g") == 1 / 3


def test_fingerprints_agree_as_texts_share_shingles():
    rng = np.random.default_rng(3)
    words = some_text(rng, 2000, 10**6).split()
    for changed in (0, 20, 60, 200, 2000):
        other = words.copy()
        for i in rng.choice(2000, changed, replace=False):
            other[i] = "new" + other[i]
        a, b = " ".join(words), " ".join(other)
        prints = minhash.fingerprints([a, b])
        assert abs((prints[0] == prints[1]).mean() - shared(a, b)) < 0.18  # four standard deviations


def near_groups(texts):
    """Smallest linked position of each text, by comparing all pairs."""
    group = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j in range(i):
            if shared(a, texts[j]) >= 0.8 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_near_duplicates_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    texts = [*ODD_TEXTS, *ODD_TEXTS[:3]]
    for _ in range(12):
        words = some_text(rng, 200, 10**6).split()
        texts.append(" ".join(words))
        for _ in range(6):  # a chain in which each text differs from the last by a few words
            for i in rng.choice(200, 3, replace=False):
                words[i] += "x"
            texts.append(" ".join(words))
    found = {r.doc_id: r.component_id for r in minhash.near_duplicates(rows(spark, texts), "doc_id", "text").collect()}
    assert [found[i] for i in range(len(texts))] == near_groups(texts)
    assert minhash.near_duplicates(rows(spark, []), "doc_id", "text").count() == 0


def test_next_rows(spark):
    ids = [5, -3, 9, 1 << 60, None, *range(100, 1100)]
    table = spark.createDataFrame([(i, f"v{i}", "own") for i in ids], "id bigint, v string, place string")
    got = {r.id: r.next_v for r in with_next(table, "id", ["v"]).collect()}
    order = sorted(ids, key=lambda i: (i is not None, i))
    assert got == {a: f"v{b}" for a, b in zip(order, [*order[1:], order[0]], strict=True)}
    assert with_next(table.limit(0), "id", ["v"]).count() == 0
    assert with_next(table.limit(1), "id", ["v"]).first().next_v == "v5"


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_document_fingerprints_query(spark, name):
    table = sorted(spark.read.parquet(f"{data_dir(name)}/documents.parquet").collect(), key=lambda r: r.doc_id)
    got = {r.doc_id: r for r in queries.document_fingerprints(spark, data_dir(name)).collect()}
    assert len(got) == len(table)
    for row, after in zip(table, [*table[1:], table[0]], strict=True):
        text, following = row.text or "", after.text or ""
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + following[:quarter]
        found = got[row.doc_id]
        assert (found.n_chars, found.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert found.fingerprint == minhash.fingerprints([text])[0].tobytes().hex()
        assert found.edited_fingerprint == minhash.fingerprints([edited])[0].tobytes().hex()
        assert abs(found.near_edited - shared(text, edited)) < 0.25
        assert abs(found.near_next - shared(text, following)) < 0.25


def plain_tokens(text):
    return re.findall("[\x20\x09-\x0d]*[^\x20\x09-\x0d]+|[\x20\x09-\x0d]+", text)


@pytest.mark.parametrize("name", [None, "sf0.001", "odd"])
def test_middles_move_and_return(spark, name):
    if name:
        table = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir(name)}/documents.parquet").collect()}
        got = queries.rearranged_documents(spark, data_dir(name)).collect()
    else:
        texts = ODD_TEXTS * 20
        table = {i: t or "" for i, t in enumerate(texts)}
        made = rows(spark, texts).select("doc_id", fill_middle.fill_in_middle(F.col("text"), F.col("doc_id")).alias("m"))
        restored = F.sha2(fill_middle.restore(F.col("output"), F.col("form")), 256)
        got = made.select("doc_id", "m.*").withColumns({"restored": restored, "output": F.sha2("output", 256)}).collect()
    assert len(got) == len(table)
    for doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored in got:
        text = table[doc_id]
        tokens = plain_tokens(text)
        digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
        h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
        a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
        prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
            expected = "plain", None, None, text
        elif h[3] % 100 < 80:
            expected = "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
        else:
            expected = "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"
        assert (n, form, prefix_chars, middle_chars) == (len(tokens), *expected[:3])
        assert output_sha256 == hashlib.sha256(expected[3].encode()).hexdigest()
        assert restored == hashlib.sha256(text.encode()).hexdigest()


def plain_collocations(table, least, longest, top):
    """Counts of every phrase and the ranking, word by word."""
    found, sizes = Counter(), Counter()
    for text, lang in table:
        text, lang = (text or "").translate({c: c + 32 for c in range(65, 91)}), lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in range(1, longest + 1):
                found.update((lang, *words[i : i + k]) for i in range(len(words) - k + 1))
    candidates = {p: a for p, a in found.items() if len(p) > 2 and a >= least}
    inner = {(p[0], *p[i:j]): 0 for p in candidates for i in range(1, len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) - 1}
    for p, a in candidates.items():
        for i in range(1, len(p)):
            for j in range(i + 2, len(p) + 1):
                if j - i < len(p) - 1:
                    inner[(p[0], *p[i:j])] = max(inner[(p[0], *p[i:j])], a)
    ranked = {}
    for p, a in candidates.items():
        if inner.get(p, 0) >= a:
            continue
        cuts = []
        for k in range(2, len(p)):
            left, right = found[p[:k]], found[(p[0], *p[k:])]
            cuts.append((1000 * a * sizes[p[0]] // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        ranked.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), left, right, sizes[p[0]]))
    return {
        (lang, i, phrase.decode(), -a, left, right, n, -score)
        for lang, all_ in ranked.items()
        for i, (score, a, phrase, left, right, n) in enumerate(sorted(all_)[:top], 1)
    }


def test_collocations_equal_plain_counts(spark):
    rng = np.random.default_rng(5)
    texts = [*ODD_TEXTS, *[some_text(rng, 300, 12) + ", The Old mill,\tthe old Mill. \x01 é" for _ in range(40)]]
    langs = lambda i: (None, "en", "de")[i % 3]
    expected = plain_collocations([(t, langs(i)) for i, t in enumerate(texts)], 5, 5, 300)
    table = rows(spark, texts, langs)
    got = phrases.collocations(table, "text", "lang", 5, 5, 300)
    assert {tuple(r) for r in got.collect()} == expected and len(expected) > 500
    assert phrases.collocations(table.limit(0), "text", "lang").count() == 0


def test_phrase_trie_bursts_and_spills():
    rng = np.random.default_rng(6)
    trie, expected, got = phrases.PhraseTrie(4), Counter(), Counter()
    for _ in range(30):
        some = rng.integers(0, 9, (2000, 4)) ** 2
        expected.update(map(tuple, some.tolist()))
        trie.add(some)
        for run, times in trie.spill(5000):
            assert run.tolist() == sorted(run.tolist())
            got.update(dict(zip(map(tuple, run.tolist()), times.tolist(), strict=True)))
        assert trie.size <= 5000
    for run, times in trie.spill(0):
        got.update(dict(zip(map(tuple, run.tolist()), times.tolist(), strict=True)))
    assert got == expected and trie.size == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_phrase_query(spark, name):
    table = [(r.text, r.lang) for r in spark.read.parquet(f"{data_dir(name)}/documents.parquet").collect()]
    assert {tuple(r) for r in queries.phrase_collocations(spark, data_dir(name)).collect()} == plain_collocations(table, 100, 5, 2000)


def test_encoder_equals_the_tokenizer_on_odd_texts():
    from flockscope.llm.packing import WordEncoder

    content = queries.tokenizer_json()
    encoder, rng = WordEncoder(content), np.random.default_rng(8)
    letters = np.array(list("aabcdeESst'tl'd. ,;:!?*#&%$()[]{}=+-_/\\\"@~^`<|>0123\t\n\x1c\x85éßİıſK中́ΣσςÅŉ½²Ⅷ’ ̸🙂"))
    texts = ["".join(rng.choice(letters, rng.integers(30))) for _ in range(5000)] + ["<|endoftext|>", "a<|ENDOFTEXT|>b", "", "don't'll", "İ İİ"]
    for text, got in zip(texts, encoder.encode(texts), strict=True):
        assert got.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_shards_are_even_within_the_smallest_capacity():
    from flockscope.llm.sharding import even_cuts, smallest_capacity

    rng = np.random.default_rng(9)
    for _ in range(300):
        sizes = (rng.pareto(1.5, rng.integers(1, 40)) * 10 + 1).astype(int).tolist()
        shards = int(rng.integers(1, 12))
        bounds = [0, *even_cuts(sizes, shards), len(sizes)]
        runs = [sum(sizes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        assert len(runs) <= shards and min(runs) > 0 and max(runs) <= smallest_capacity(sizes, shards)
    bounds = [0, *even_cuts([10] * 100, 24), 100]
    assert {b - a for a, b in zip(bounds[:-1], bounds[1:], strict=True)} == {4, 5}


def test_number_signs_are_no_letters_and_long_words_need_little_room():
    from flockscope.llm import language

    model = language.train({"en": {"the": 3, "cat": 1}, "de": {"der": 3, "hund": 1}}, ["th", "er", "d", "h", "e"])
    found = language.identify(["½", "² Ⅷ 3", "the", "der", "d" * 100_000, None], model)
    assert found["language"].tolist() == ["und", "und", "en", "de", "de", "und"]


def test_keys_that_stand_twice_and_names_after_a_dot():
    from flockscope.llm.credentials import find_spans

    key = "q9Zx4Lm7Vt2Rk8Wc5Yb1Hn6Jd3Fs0Pg"  # made up for the test
    text = f"bearer {key} and again bearer {key}"
    assert [text[a:b] for kind, a, b in find_spans(text) if kind == "novel"] == [key, key]
    text = f"bearer {key}.internal_service_handler"
    assert [text[a:b] for kind, a, b in find_spans(text) if kind == "novel"] == [key]


def test_texts_without_secrets(spark):
    from flockscope.llm import credentials

    texts = [*ODD_TEXTS, "password = hunter2hunter2 and more", "AKIA" + "Z" * 16]  # made up for the test
    text = F.col("text")
    table = rows(spark, texts).select(text, credentials.redacted(text, credentials.secret_spans(text)).alias("two"), credentials.without_secrets(text).alias("one"))
    got = table.collect()
    assert all(r.one == r.two for r in got) and got[-1].one == got[-2].one.split(" ")[0] == "[redacted]"
