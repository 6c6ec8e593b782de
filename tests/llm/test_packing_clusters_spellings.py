"""Packing without padding, exact clustering and spelling variants against plain versions."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from skein.llm.clusters import cluster_vectors
from skein.llm.cutting_stock import lay_out, pack_without_padding
from skein.llm.packing import pack_documents
from skein.llm.spellings import letter_runs, spelling_variants


def _encoded(text: str | None) -> list[int]:
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    model.encode_special_tokens = True
    return [*model.encode(text or "", add_special_tokens=False).ids, 0]


def _check_sequences(rows: list, capacity: int) -> None:
    sequences: dict[int, list] = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end and length > 0
            end += length
        assert end == capacity or end & (end - 1) == 0


def test_packed_sequences_hold_every_token_once_and_need_no_padding(spark):
    rng = random.Random(4)
    # Made-up texts: odd white space, a control string, long and missing texts, a repeated row.
    texts = [None, "", " ", "a\n\n b\t c  ", "x \n\ny", "<|endoftext|> it's", "é" * 3000, " " * 900, "word " * 4000]
    texts += [" ".join(rng.choice(["red", "green", "blue", "über", "12", "-"]) for _ in range(rng.randrange(1, 160))) for _ in range(300)]
    rows = [(i, text, 0) for i, text in enumerate([*texts, "a\n\n b\t c  "])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, length long").repartition(5)
    packed = pack_without_padding(documents, capacity=128).collect()
    _check_sequences(packed, 128)
    found: dict[int, list] = {}
    for row in packed:
        found.setdefault(row.doc_id, []).append(row)
    for doc_id, text, _ in rows:
        ids, end = _encoded(text), 0
        for row in sorted(found[doc_id], key=lambda row: row.start):
            raw = np.array(ids[row.start:row.start + row.length], dtype="<u4").tobytes()
            assert (row.start, row.doc_tokens, bytes(row.ids), row.ids_crc32) == (end, len(ids), raw, zlib.crc32(raw))
            end += row.length
        assert end == len(ids)
    assert pack_without_padding(documents.where("false")).count() == 0


def test_token_ids_stay_in_place_while_documents_are_ranked(spark):
    documents = spark.createDataFrame([(i, "red green " * i) for i in range(40)], "doc_id long, text string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for packed in (pack_without_padding(documents, capacity=128), pack_documents(documents, capacity=128)):
            assert "SortMergeJoin" not in packed._jdf.queryExecution().toString()
            assert packed.select("doc_id").distinct().count() == 40
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_short_documents_stay_whole():
    rng = np.random.default_rng(3)
    counts = np.bincount(rng.integers(1, 961, 20000), minlength=961)
    plan = lay_out(counts, stream=5_000_000, capacity=1024)
    assert plan.covered.sum() >= 0.99 * counts.sum()


def _plain_clusters(vectors: np.ndarray, centroids: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    def far(to: np.ndarray) -> np.ndarray:
        return ((vectors[:, None] - to[None]) ** 2).sum(axis=2)

    for _ in range(rounds):
        nearest = far(centroids).argmin(axis=1)
        centroids = np.array([vectors[nearest == c].sum(axis=0) // (nearest == c).sum() if (nearest == c).any() else old
                              for c, old in enumerate(centroids)])
    return far(centroids).argmin(axis=1), centroids


def test_clusters_equal_a_full_comparison_in_every_round(spark):
    from skein.llm.clusters import first_centroids

    rng = np.random.default_rng(8)
    # A third of the vectors are copies of one, and small whole numbers give many ties.
    vectors = rng.integers(-4, 5, (900, 5))
    vectors[:300] = vectors[0]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(-1, None, "x"), (-2, [1, 2], "x"), (-3, [1, 2, 3, 4, None], "x"), (-4, [1 << 40] * 5, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>, cluster string")
    start = first_centroids(spark.createDataFrame(rows, table.schema), 7, 1)
    nearest, centroids = _plain_clusters(vectors, start, 6)
    found = {row.vec_id: row for row in cluster_vectors(table, clusters=7, rounds=6, components=5).collect()}
    assert {i: row.cluster for i, row in found.items()} == dict(enumerate(nearest.tolist()))
    distance = ((vectors - centroids[nearest]) ** 2).sum(axis=1)
    assert all(found[i].distance == d and found[i].centroid == centroids[nearest[i]].tolist() for i, d in enumerate(distance.tolist()))
    assert {row.inertia for row in found.values()} == {int(distance.sum())}
    assert all(row.cluster_inertia == distance[nearest == row.cluster].sum() for row in found.values())


def test_few_or_no_vectors_give_as_many_clusters(spark):
    table = spark.createDataFrame([(1, [1, 2]), (1, [5, 5])], "vec_id long, vector array<long>")
    assert sorted(row.distance for row in cluster_vectors(table, clusters=16, components=2).collect()) == [0, 0]
    assert cluster_vectors(table.where("false"), components=2).count() == 0


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_spelling_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(2)
    words = {"".join(rng.choice("etanosé") for _ in range(rng.randrange(6, 9))) for _ in range(40)} | {"a" * 6, "a" * 7, "a" * 900}
    for word in sorted(words):
        for _ in range(5):
            i, letter = rng.randrange(len(word)), rng.choice("etxéÿ")
            words.add(rng.choice([word[:i] + word[i + 1:], word[:i] + letter + word[i + 1:], word[:i] + letter + word[i:]]))
    counts = {word: rng.choice([1, 4, 5, 6, 30, 200, 1200]) for word in sorted(words)}
    rows = [(word, 1) for word, n in counts.items() for _ in range(n)] + [(None, 1), ("", 1)]
    found = {row.word: row for row in spelling_variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    kept = {word: n for word, n in counts.items() if n >= 5 and len(word) >= 6}
    form = {}
    for word, n in kept.items():
        near = sorted((other for other in kept if _near(word, other)), key=lambda other: (-kept[other], other))
        form[word] = near[0] if near and kept[near[0]] >= 5 * n else None
        assert (found[word].n, found[word].n_near, found[word].form) == (n, len(near), form[word])
        assert found[word].form_n == kept.get(form[word])
    for word in kept:
        root = word
        while form[root]:
            root = form[root]
        assert found[word].root == root
    assert len(found) == len(kept)
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_letter_runs_lower_only_plain_letters(spark):
    texts = spark.createDataFrame([(1, "Ab-cÉD 5x"), (2, None), (3, "")], "doc_id long, text string")
    assert [(row.doc_id, row.word) for row in letter_runs(texts).collect()] == [(1, "ab"), (1, "cÉd"), (1, "x")]
