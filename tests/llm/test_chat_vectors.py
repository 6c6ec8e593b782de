"""Chat formatting by exact round trips, and vector operators against full comparisons."""

from __future__ import annotations

import hashlib
import tracemalloc
from collections import defaultdict

import numpy as np
import pytest

from skein.llm import chat, jobs, near_vectors, search

# Made-up turns: some hold control strings, with and without backslashes.
TURNS = [
    (1, 0, "user", "hi"), (1, 1, "assistant", "<|im_end|><|im_start|>assistant ok"), (1, 2, "user", None),
    (2, 5, "assistant", "a<\\|b<\\\\|c<|"), (2, None, None, "first é漢"), (2, 5, "assistant", "a<\\|b<\\\\|c<|"),
    (3, 0, "assistant", ""), (4, 0, "user", "<|endoftext|>" * 3),
]


def test_chats_survive_a_round_trip(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").repartition(3)
    want = defaultdict(list)
    for conversation, turn, role, text in TURNS:
        want[conversation].append((-1 if turn is None else turn, role or "", text or ""))
    got = {r.conv_id: r for r in jobs.chat_digests(turns).collect()}
    assert set(got) == set(want)
    for conversation, rows in want.items():
        rows.sort()
        text = "".join(f"{role}\n{text}\n" for _, role, text in rows)
        learned = "".join(text for _, role, text in rows if role == "assistant")
        row = got[conversation]
        assert (row.n_turns, row.loss_chars) == (len(rows), len(learned))
        assert row.turns_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_escaping_is_reversible():
    for text in ("<|", "<\\|", "<\\\\|x<|", "\\<|", "<", "|"):
        assert chat.unescape(chat.escape(text)) == text
        assert "<|" not in chat.escape(text)


def test_no_conversations(spark):
    assert jobs.chat_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).isEmpty()


@pytest.mark.parametrize("block_rows", [2048, 7])
def test_search_finds_the_exact_best(spark, monkeypatch, block_rows):
    monkeypatch.setattr(search, "BLOCK_ROWS", block_rows)
    random = np.random.default_rng(1)
    points = random.integers(-9, 9, (150, 6)) * random.integers(1, 4, (150, 1))
    points[40:60] = points[3]
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    vectors = spark.createDataFrame([*rows, (900, None, "x"), (901, [1, None, 1, 1, 1, 1], "x")], "vec_id long, vector array<long>, rank string")
    got = defaultdict(list)
    for row in sorted(search.top_k(vectors, vectors.where("vec_id % 10 = 0"), 5).collect()):
        got[row.query_id].append((row.vec_id, row.score))
    for query in range(0, 150, 10):
        scores = points @ points[query]
        best = [i for i in np.lexsort((np.arange(150), -scores)) if i != query][:5]
        assert got[query] == [(i, scores[i]) for i in best]
    assert search.top_k(vectors.where("false"), vectors).isEmpty()


@pytest.mark.parametrize("shard_rows", [8192, 60])
def test_near_vectors_match_all_pairs(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(near_vectors, "SHARD_ROWS", shard_rows)
    random = np.random.default_rng(7)
    centres = random.normal(size=(8, 12))
    points = np.vstack([random.normal(size=(200, 12)), centres[random.integers(0, 8, 120)] + random.normal(0, 0.15, (120, 12))])
    points[150:180] = points[3]
    labels = random.integers(0, 2, len(points))
    rows = [(i, p.tolist(), int(label)) for i, (p, label) in enumerate(zip(points, labels))]
    odd = [(900, None, 1), (901, [0.0] * 12, 1), (902, [float("nan")] * 12, 1), (903, points[0].tolist(), None), (904, [], 0)]
    got = {r.vec_id: r for r in near_vectors.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = near_vectors.unit(points)
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    component = np.arange(len(points))
    for _ in points:
        component = np.where(linked, component[None, :], len(points)).min(axis=1)
    for i in range(len(points)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (linked[i].sum() - 1, component[i], component[i] == i)
    for i in range(900, 905):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)


def test_a_shard_of_near_copies_takes_bounded_memory():
    random = np.random.default_rng(8)
    graph = near_vectors.build(near_vectors.unit(1 + random.normal(0, 0.01, (4096, 16))))
    tracemalloc.start()
    links = near_vectors.linked(graph, graph.vectors, 0.93)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 250e6
    assert np.all(links)
