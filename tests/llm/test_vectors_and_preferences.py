"""Near-duplicate vectors against all pairs, and preference pairs against a plain rendering."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from flockscope.llm import vector_dedup
from flockscope.llm.preferences import preference_examples


def test_vector_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 40)  # so that a small group spans several blocks
    rng = np.random.default_rng(1)
    centre = rng.standard_normal(16)
    data = [(centre + 0.08 * rng.standard_normal(16)).tolist() for _ in range(90)]
    data += [rng.standard_normal(16).tolist() for _ in range(60)] + [centre.tolist()] * 5 + [(2 * centre).tolist()]
    labels = [i % 2 for i in range(90)] + [0] * 66
    odd = [None, [], [0.0] * 16, [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], centre.tolist(), [1e-40] * 16, [1e38] * 16]
    data, labels = data + odd, labels + [0] * 6 + [None, 1, 1]
    rows = [(i, x, label, "own") for i, (x, label) in enumerate(zip(data, labels, strict=True))]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int, copies string")

    def cosine(a, b):
        a, b = np.array(a) / max(map(abs, a)), np.array(b) / max(map(abs, b))
        return a @ b / np.sqrt((a @ a) * (b @ b))

    usable = [i for i, x in enumerate(data) if x and labels[i] is not None and None not in x and np.isfinite(x).all() and any(x)]
    links = [(a, b) for a, b in itertools.combinations(usable, 2) if labels[a] == labels[b] and cosine(data[a], data[b]) >= 0.98]
    root, degree = list(range(len(data))), [0] * len(data)
    for a, b in links:
        degree[a] += 1
        degree[b] += 1
    for _ in range(len(data)):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    assert max(degree) > 20
    got = vector_dedup.near_duplicate_vectors(table, "vec_id", "embedding", "label", passes=6, window=20).collect()
    assert {tuple(r) for r in got} == {(i, degree[i], root[i], root[i] == i) for i in range(len(data))}


@pytest.mark.parametrize(("lean", "options"), [(0.5, {"passes": 3, "window": 2}), (0.0, {"passes": 3, "window": 2})])
def test_pairs_are_found_in_large_and_leaning_labels(spark, lean, options):
    rng = np.random.default_rng(3)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    one = unit(np.sqrt(lean) * unit(rng.standard_normal(64)) + np.sqrt(1 - lean) * unit(rng.standard_normal((3000, 64))))
    aside = rng.standard_normal(one.shape)
    aside = unit(aside - (aside * one).sum(axis=1, keepdims=True) * one)
    two = 0.981 * one + np.sqrt(1 - 0.981**2) * aside
    table = spark.createDataFrame([(i, x, 0) for i, x in enumerate(np.concatenate([one, two]).tolist())], "vec_id bigint, embedding array<double>, label int")
    got = vector_dedup.near_duplicate_vectors(table, "vec_id", "embedding", "label", **options)
    assert got.where("vec_id >= 3000 AND component_id = vec_id - 3000 AND n_links = 1").count() >= 0.998 * 3000


def test_no_vectors(spark):
    table = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert vector_dedup.near_duplicate_vectors(table, "vec_id", "embedding", "label", passes=1).count() == 0


# Chat turns here are made up for the test.
TURNS = [
    (1, True, 0, "user", "hi"), (1, True, 1, "assistant", "good"), (1, True, 2, "user", "bye"), (1, True, 3, "assistant", "see you"),
    (1, False, 0, "user", "hi"), (1, False, 1, "assistant", "bad"), (1, False, 1, "assistant", "bad"),
    (2, True, 5, None, None), (2, False, 7, None, ""), (2, False, 8, "assistant", "é🙂"),
    (3, True, 0, "user", "alone"), (None, True, 0, "user", "x"), (None, False, 0, "user", "x"), (4, True, None, "user", "x"),
]


def test_preference_pairs(spark):
    table = spark.createDataFrame(TURNS, "pair int, chosen boolean, turn int, role string, text string")
    got = {r.pair: r for r in preference_examples(table, "pair", "chosen", "turn", "role", "text").collect()}
    assert set(got) == {1, 2}
    one, two = got[1], got[2]
    assert one.prompt == "<|user|>\nhi<|end|>\n" and one.prompt_turns == 1 and one.informative
    marked = lambda text, mask: [text[s.start : s.end] for s in mask]
    assert marked(one.chosen_completion, one.chosen_mask) == ["good<|end|>\n", "see you<|end|>\n"]
    assert one.rejected_completion == "<|assistant|>\nbad<|end|>\n"
    assert marked(one.rejected_completion, one.rejected_mask) == ["bad<|end|>\n"]
    assert (two.prompt, two.chosen_completion, two.chosen_mask, two.informative) == ("<|unknown|>\n<|end|>\n", "", [], False)
    assert len(two.rejected_mask) == 1 and two.rejected_mask[0].end == len("<|assistant|>\né") + len("<|end|>\n") + 1


def test_no_conversations(spark):
    table = spark.createDataFrame([], "pair int, chosen boolean, turn int, role string, text string")
    assert preference_examples(table, "pair", "chosen", "turn", "role", "text").count() == 0
