"""Operators on documents against plain Python versions, on small rows made up for these tests."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skein.llm import language, lines, mixing, ngram_join, packing, repeats, similar, suffixes, texts, toxicity
from skein.llm.texts import utf8

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, line string, key int"


def made_up_texts(seed: int = 5) -> list[str | None]:
    """Random words in lines, near and exact copies, and texts that are null, blank or odd."""
    random = np.random.default_rng(seed)
    words = [f"w{i}" for i in range(400)]
    texts = ["\n".join(" ".join(random.choice(words, 12)) for _ in range(random.integers(1, 9))) for _ in range(60)]
    for i in range(25):
        parts = texts[i % 5].split(" ")
        for _ in range(int(random.integers(0, 4))):
            parts[int(random.integers(len(parts)))] = str(random.choice(words))
        texts.append(" ".join(parts))
    return texts + [None, "", " \t\n", "A", "a", "é ü", "x" * 700, "One two", "one\x0btwo", "\n\n" + texts[0], texts[1]]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en", None if i % 9 == 0 else f"s{i % 4}" if i % 3 else "hot", 0, "clash", i) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def words(text: str | None) -> list[str]:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def components(sets: dict[int, set], percent: int) -> dict[int, int]:
    found = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if sets[a] and 100 * shared >= percent * len(sets[a] | sets[b]):
                    found[a] = found[b] = min(found[a], found[b])
        if all(found[found[i]] == found[i] for i in found):
            break
    return found


@pytest.mark.parametrize("block_rows", [8192, 3])
def test_near_duplicates_match_all_pairs(documents, monkeypatch, block_rows):
    monkeypatch.setattr(similar, "BLOCK_ROWS", block_rows)
    texts = {r.doc_id: words(r.text) for r in documents.collect()}
    sets = {i: {tuple(w[k:k + 3]) for k in range(len(w) - 2)} or ({tuple(w)} if w else set()) for i, w in texts.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(documents, 3, 80).collect()}
    want = components(sets, 80)
    assert got == {i: (len(sets[i]), want[i]) for i in sets}
    assert len(set(want.values())) < len(want)


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_near_copies_share_a_key_whatever_batch_they_are_in(percent):
    random = np.random.default_rng(percent)
    for size in (*range(1, 60), *random.integers(60, 6000, 60), 4240, 4237):
        longer = np.sort(random.integers(0, 1 << 63, size + 1).astype(np.uint64) * np.uint64(2))
        if 100 * size < percent * (size + 1):
            continue
        sides = [np.delete(longer, random.integers(size + 1)), longer]
        keys = [ngram_join.fragment_keys(side, np.array([0, len(side)]), percent)[0] for side in sides]
        assert len(np.intersect1d(*keys)), size


def test_large_sets_with_one_common_key_are_told_apart(spark):
    random = np.random.default_rng(2)
    first, other = (np.unique(random.integers(0, 1 << 63, 6000).astype(np.uint64)) for _ in range(2))
    near = np.sort(np.append(first[:5700], other[:200]))
    sets = [first, other, near]
    sketches = similar.sized_sketches(np.concatenate(sets), np.append(0, np.cumsum([len(s) for s in sets])), 80).to_pylist()
    rows = [(1, doc, 0, len(s), 0, bytearray(bits), doc, True) for doc, (s, bits) in enumerate(zip(sets, sketches))]
    table = spark.createDataFrame(rows, "key long, doc long, line int, size long, position int, bits binary, label long, unsettled boolean")
    assert [(r.doc, r.other_doc) for r in similar.close_pairs(table, 80, similar.ALL_ROWS).collect()] == [(2, 0)]


def test_sketches_of_different_widths_never_hide_a_similar_set():
    random = np.random.default_rng(4)
    for size in random.integers(1, 40000, 40).tolist():
        large = np.unique(random.integers(0, 1 << 63, size).astype(np.uint64))
        small = large[:-(-len(large) * 80 // 100)]
        bits = similar.sized_sketches(np.append(small, large), np.array([0, len(small), len(small) + len(large)]), 80).to_pylist()
        width = np.array([len(b) // 8 for b in bits])
        a, b = similar._folded(bits, width, int(width.min()))
        assert np.bitwise_count(a ^ b).sum() <= len(large) - len(small)


def test_near_duplicate_stage_moves_only_doubtful_texts(spark):
    import corpus_pipeline

    # Made-up rows: a near copy, a repeated row, one id with two texts, and rows without id or text.
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text), (2, text + " end"), (3, "a b c d e f"), (3, "a b c d e f"), (4, "one text here"), (4, "another one there"),
            (None, "no id"), (None, "no id"), (5, None), (6, "")]
    documents = spark.createDataFrame([(*row, "en") for row in rows], "doc_id long, text string, lang string")
    left = corpus_pipeline.drop_near_duplicates(spark, documents, "")
    want = [(1, text), (3, "a b c d e f"), *rows[4:]]
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter(want)
    assert left.columns == documents.columns
    many = spark.range(2000).select(F.col("id").alias("doc_id"))
    assert many.where(similar.may_be_among(many.where("doc_id < 100"))("doc_id")).count() < 110


def test_line_removal_matches_all_pairs(documents):
    got = {r.doc_id: (r.text, r.n_removed) for r in lines.remove_repeated_lines(documents).collect()}
    earlier: list[set] = []
    for row in sorted(documents.collect(), key=lambda r: r.doc_id):
        kept, removed = [], 0
        for line in (row.text or "").split("\n"):
            own = set(words(line))
            again = bool(own) and any(100 * len(own & other) >= 80 * len(own | other) for other in earlier)
            earlier += [own] if own else []
            removed += again
            kept += [] if again else [line]
        assert got[row.doc_id] == (None if row.text is None else "\n".join(kept), removed), row.doc_id


def test_line_removal_keeps_all_columns(documents):
    left = lines.remove_repeated_lines(documents)
    assert set(documents.columns) < set(left.columns)
    assert left.count() == documents.count()


@pytest.mark.parametrize("crowded", [20_000, 1])
def test_repeated_strings_match_counts(documents, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    length = 100
    texts = {r.doc_id: (r.text or "").encode() for r in documents.collect()}
    counts = Counter(t[i:i + length] for t in texts.values() for i in range(len(t) - length + 1))
    got = {r.doc_id: r for r in repeats.remove_repeats(documents, length).collect()}
    for doc, text in texts.items():
        gone = np.zeros(len(text), dtype=bool)
        for i in range(len(text) - length + 1):
            if counts[text[i:i + length]] > 1:
                gone[i:i + length] = True
        assert bytes(got[doc].kept) == bytes(np.frombuffer(text, np.uint8)[~gone]), doc
        assert sum(b - a for a, b in got[doc].spans) == gone.sum()
    assert any(row.spans for row in got.values())


def test_rows_that_repeat_an_id_lose_only_their_own_repeats(spark):
    # Made-up texts: one id has a short and a long text, another row has no id.
    shared = "".join(chr(97 + i * i % 23) for i in range(90))
    rows = [(1, "short"), (1, shared + " and more"), (None, "before " + shared), (2, None)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 80).collect()
    assert Counter((row.doc_id, bytes(row.kept)) for row in got) == Counter([(1, b"short"), (1, b" and more"), (None, b"before "), (2, b"")])


def test_suffix_order_matches_sorting():
    random = np.random.default_rng(2)
    for letters in (1, 2, 3, 20):
        for size in (1, 2, 7, 60):
            text = np.append(random.integers(1, letters + 1, size), 0).astype(np.int16)
            assert suffixes.suffix_order(text, 1 << 20).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def test_packing_is_gapless_and_exact(documents):
    from tokenizers import Tokenizer

    capacity = 64
    got = packing.pack_documents(documents, capacity).collect()
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in got:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
        assert row.ids_crc32 == zlib.crc32(row.ids)
    total = 0
    for row in documents.collect():
        ids = model.encode(row.text or "", add_special_tokens=False).ids + [packing.END_ID]
        parts = sorted(pieces[row.doc_id], key=lambda p: p.piece)
        assert np.concatenate([np.frombuffer(p.ids, "<u4") for p in parts]).tolist() == ids
        assert [p.start for p in parts] == list(range(0, len(ids), capacity))
        total += len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    assert len(sequences) <= -(-total // capacity) * 1.05 + 1


def test_word_ids_equal_those_of_the_whole_text():
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    parts = ["'s", "S", "ll", "'re", "a", "B", "23", "!", "<|", "|>", "<|endoftext|>", "<|ENDOFTEXT|>", "é", "e\u0301", "\u00a0", " ", "\n", "漢", "K", "-"]
    random = np.random.default_rng(4)
    texts = ["".join(random.choice(parts, random.integers(0, 12))) for _ in range(3000)]
    ids, first = packing.token_ids(*utf8(pa.array(texts)))
    for text, begin, end in zip(texts, first[:-1], first[1:]):
        assert ids[begin:end].tolist() == [*model.encode(text, add_special_tokens=False).ids, packing.END_ID], repr(text)


def test_best_fit_runs_place_every_document():
    counts = {5: 3, 4: 7, 3: 1, 1: 20}
    used, ranks = defaultdict(int), defaultdict(set)
    for size, rank, many, stack, sequence, offset in packing.best_fit_runs(counts, 8):
        for nth in range(many):
            assert rank + nth not in ranks[size]
            ranks[size].add(rank + nth)
            place = sequence + nth // stack
            assert used[place] == offset + nth % stack * size
            used[place] += size
    assert {size: len(r) for size, r in ranks.items()} == counts
    assert max(used.values()) <= 8


def test_mix_reaches_targets_and_repeats(documents):
    plan, draws = mixing.mix_sources(documents, block_words=16, shard_blocks=4)
    taken = {r.key: r.taken for r in draws.groupBy("key").agg(F.sum(F.col("last") - F.col("first")).alias("taken")).collect()}
    by_source, wanted = defaultdict(int), {}
    for row in plan.collect():
        assert taken.get(row.key, 0) <= 2 * row.size
        by_source[row.source] += taken.get(row.key, 0)
        wanted[row.source] = row.target
    for source, target in wanted.items():
        assert abs(by_source[source] - target) <= 16
    again = mixing.mix_sources(documents.repartition(2), block_words=16, shard_blocks=4)[1]
    assert again.exceptAll(draws).isEmpty()
    assert draws.select("shard").distinct().count() > 1
    mixed = mixing.mixed_documents(documents, block_words=16, shard_blocks=4)
    assert mixed.columns == documents.columns
    assert mixed.select(F.sum(mixing.word_count("text"))).first()[0] == sum(by_source.values())


def test_mix_takes_rows_without_an_id_of_their_own(spark):
    texts = [" ".join(f"{name}{i}" for i in range(size)) for name, size in (("a", 40), ("b", 30), ("c", 5), ("d", 50), ("e", 20))]
    rows = list(zip([None, None, 7, 7, 8], texts, ["web"] * 5))
    mixed = mixing.mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), share=2.0, block_words=16)
    got = [(r.doc_id, word) for r in mixed.collect() for word in r.text.split()]
    assert Counter(got) == {(doc, word): 2 for doc, text, _ in rows for word in text.split()}


def test_targets_share_what_a_source_cannot_give():
    assert mixing.targets([10, 100, 100], (3, 1, 2), 1.5, 2.0) == pytest.approx([20, 295 / 3, 590 / 3])
    assert mixing.targets([0, 0], (3, 1, 2), 1.5, 2.0) == [0, 0]


def test_languages_are_told_apart(spark):
    parts = {"aa": ["kala", "mato", "sulo"], "bb": ["krind", "stolg", "frump"]}
    random = np.random.default_rng(3)
    rows = [(" ".join("".join(random.choice(parts[name], 2)) for _ in range(20)), name) for name in parts for _ in range(40)]
    model = language.fit_languages(spark.createDataFrame(rows[::2], "text string, lang string"))
    odd = [(None, "und"), ("", "und"), ("12 + 3", "und"), ("12 – 3 €", "und"), ("5 🙂", "und")]
    single = language.identify(spark.createDataFrame([("A",), ("7 x",), ("A.",), ("é",)], "text string"), model)
    assert {row.lang_pred for row in single.collect()} <= {"aa", "bb"}
    asked = spark.createDataFrame(rows[1::2] + odd, "text string, want string")
    for row in language.identify(asked, model).collect():
        assert row.lang_pred == row.want
        assert 0 <= row.score <= 1


def test_copies_of_a_text_do_not_change_its_language(spark):
    parts = {"aa": ["kala", "mato", "sulo"], "bb": ["kala", "stolg", "frump"]}
    rows = [(f"{a} {b} {i}", name) for name in parts for a in parts[name] for b in parts[name] for i in range(5)]
    models = [language.fit_languages(spark.createDataFrame(rows + [("sulo sulo", "aa")] * copies, "text string, lang string")) for copies in (1, 900)]
    assert np.array_equal(models[0].planes[0], models[1].planes[0])


def test_toxic_expressions_are_found_in_long_texts(spark):
    random = np.random.default_rng(4)
    words_ = [f"{a}{b}" for a in "bcdfgh" for b in ("anta", "elmo", "irus", "olda")]
    rows = [(" ".join([*random.choice(words_, 80), *(["zorrk"] if i % 5 == 0 else [])]), int(i % 5 == 0)) for i in range(300)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows[:200], "text string, toxic int"))
    asked = spark.createDataFrame(rows[200:] + [(None, 0), ("", 0)], "text string, want int")
    for row in toxicity.score_toxicity(asked, model).collect():
        assert (row.score >= 0.5) == bool(row.want), row


def test_expressions_with_similar_hashes_have_their_own_counts(spark):
    # Two made-up words whose hashes agree in the first 21 bits.
    rows = [(f"kalo {'daka' if i % 4 else 'fozo'} n{i}", int(i % 4 == 0)) for i in range(300)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    asked = spark.createDataFrame([("kalo daka", 0), ("kalo fozo", 1), ("kalo", 0)], "text string, want int")
    for row in toxicity.score_toxicity(asked, model).collect():
        assert (row.score >= 0.5) == bool(row.want), row


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert ngram_join.near_duplicates(empty).isEmpty()
    assert lines.remove_repeated_lines(empty).isEmpty()
    assert repeats.remove_repeats(empty).isEmpty()
    assert packing.pack_documents(empty).isEmpty()
    assert mixing.mixed_documents(empty).isEmpty()
    assert language.identify(empty, language.fit_languages(empty)).isEmpty()
    labelled = empty.withColumn("toxic", F.lit(1))
    assert toxicity.score_toxicity(empty, toxicity.fit_toxicity(labelled)).isEmpty()


@pytest.mark.parametrize("percent", [40, 60, 80, 90])
def test_similar_lines_always_share_a_prefix_key(percent):
    rng = np.random.default_rng(percent)
    missed = compared = 0
    for _ in range(3000):
        common = rng.choice(1000, rng.integers(1, 30), replace=False)
        sides = [np.union1d(common, rng.choice(1000, rng.integers(0, 1 + len(common) // 2))) for _ in range(2)]
        shared = len(np.intersect1d(*sides))
        if 100 * shared < percent * (len(sides[0]) + len(sides[1]) - shared):
            continue
        keys = []
        for side in sides:
            size = np.array([len(side)])
            leading = side[:lines.prefix_length(size, percent)[0]].astype(np.uint64)
            keys.append(lines.prefix_keys(leading, np.array([0, len(leading)]), size, percent)[0])
        compared += 1
        missed += not len(np.intersect1d(*keys))
    assert compared > 100 and not missed


@pytest.mark.parametrize("percent", [40, 50, 80, 99])
def test_sizes_of_similar_sets_have_neighbouring_grades(percent):
    small, large = np.meshgrid(np.arange(1, 1500), np.arange(1, 1500))
    similar_sizes = (small <= large) & (100 * small >= percent * large)
    grades = [similar.size_grades(side[similar_sizes], percent).astype(int) for side in (small, large)]
    assert np.abs(grades[0] - grades[1]).max() <= 1


def test_keys_are_shared_only_by_sets_of_similar_size(spark):
    rows = spark.createDataFrame([(key << 32, size) for key, sizes in enumerate([(10, 11), (10, 100), (50,)], 1) for size in sizes],
                                 "key long, size long")

    def keys(batches):
        for batch in batches:
            yield batch.column(0).to_numpy().view(np.uint64), similar.size_grades(batch.column(1).to_numpy(), 80)

    shared = similar.shared_keys(rows, keys, 5, graded=True)
    found = shared.has(np.array([1, 1, 2, 2, 3], np.uint64) << np.uint64(32), similar.size_grades(np.array([10, 11, 10, 100, 50]), 80))
    assert found.tolist() == [True, True, False, False, False]


def test_large_tables_of_a_step_are_given_up_in_later_stages(monkeypatch):
    made = []
    large = texts.held_for_stage(lambda name: made.append(name) or name)
    batch = pa.RecordBatch.from_arrays([pa.array(["some text"])], ["text"])
    for stage in (1, 1, 2, 3):
        monkeypatch.setattr(texts, "_stage", lambda stage=stage: stage)
        if stage != 2:
            assert large("table") == "table"
        list(texts.slices(batch))
    assert made == ["table", "table"]
