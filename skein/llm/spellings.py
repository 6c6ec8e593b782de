"""Spelling variants: words that differ by one letter, grouped under their most frequent form.

Letters are dealt into groups, and a word becomes the list of its letter counts per group.  One
inserted, deleted or replaced letter changes these counts by at most one surplus and one deficit.
Words therefore lie in a trie with one group per level, and a depth-first search walks the trie
against itself: two nodes stay together while their counts differ by no more than what is left of
one surplus and one deficit.  Words that reach a pair of leaves are verified letter by letter.

The first levels of the trie decide which task holds a word.  A word goes to the branch of its own
counts and to those with one letter fewer, so any two words that may be near meet in exactly one
branch, and no branch has to know the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from skein.llm.texts import mixed, ready, saved, utf8

LETTER_RUN = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Frequent letters lie apart and come first, so that the first levels divide words evenly.
GROUPS = ["e", "i", "a", "r", "t", "o", "n", "s", "lz", "cw", "dv", "uk", "mqx", "pjy", "gb", "hf"]
TOP = 8
HELD_WORDS = 1 << 15
HELD_PAIRS = 1 << 19


def letter_runs(documents: DataFrame) -> DataFrame:
    """Every run of letters in the texts, with A to Z in lower case, as (doc_id, word)."""
    runs = F.explode(F.regexp_extract_all("text", F.lit(LETTER_RUN), F.lit(0)))
    return documents.select("doc_id", runs.alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def letters_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words of Latin letters as one byte per letter, and where each word begins."""
    data, offsets = utf8(column)
    lead = data == 0xC3
    before = np.append(0, np.cumsum(lead))
    return np.where(data < 0x80, data, data + np.uint8(0x40))[~lead], offsets - before[offsets]


def letter_counts(letters: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many letters of each group every word has, one row per word."""
    group = np.arange(256) % len(GROUPS)
    for number, members in enumerate(GROUPS):
        group[[ord(letter) for letter in members]] = number
    place = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) * len(GROUPS) + group[letters]
    return np.bincount(place, minlength=(len(offsets) - 1) * len(GROUPS)).reshape(-1, len(GROUPS))


def each_of(many: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers, row i ``many[i]`` times, and a count from 0 within each row."""
    row = np.repeat(np.arange(len(many)), many)
    return row, np.arange(len(row)) - (np.cumsum(many) - many)[row]


def candidates(counts: np.ndarray, spent: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of words whose letter counts allow one edit, each pair once, in blocks.

    ``spent`` is the top group in which a word gave up one letter to come to its branch, or -1.
    """
    top = counts[:, :TOP] - (spent[:, None] == np.arange(TOP))
    branch = np.unique(top, axis=0, return_inverse=True)[1].ravel()
    heads, node = np.unique(branch * (TOP + 1) + spent + 1, return_inverse=True)
    levels = []
    for level in range(TOP, len(GROUPS)):
        wide = int(counts[:, level].max()) + 3
        codes, node = np.unique(node * wide + counts[:, level] + 1, return_inverse=True)
        levels.append((wide, codes))
    order = np.argsort(node, kind="stable")
    leaf = np.searchsorted(node[order], np.arange(node.max() + 2))

    # Nodes of one branch meet, except words that gave up the same letter: they meet elsewhere.
    last = np.searchsorted(heads, (heads // (TOP + 1) + 1) * (TOP + 1))
    left, nth = each_of(last - np.arange(len(heads)))
    right, kept = left + nth, heads % (TOP + 1) == 0
    meet = (left != right) | kept[left]
    stack = [(0, left[meet], right[meet], kept[left][meet], kept[right][meet])]
    while stack:
        level, left, right, surplus, deficit = stack.pop()
        if len(left) > HELD_PAIRS:
            half = len(left) // 2
            stack += [(level, *(part[cut] for part in (left, right, surplus, deficit))) for cut in (slice(half), slice(half, None))]
        elif level == len(levels):
            yield from _leaf_pairs(order, leaf, left, right)
        else:
            wide, codes = levels[level]
            first = np.searchsorted(codes, left * wide)
            pair, nth = each_of(np.searchsorted(codes, (left + 1) * wide) - first)
            child = first[pair] + nth
            found = []
            for more, allowed in ((-1, surplus[pair]), (0, True), (1, deficit[pair])):
                wanted = codes[child] + (right - left)[pair] * wide + more
                other = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
                # A node that meets itself would give every pair of children twice.
                ok = allowed & (codes[other] == wanted) & ((left != right)[pair] | (other >= child))
                found.append((child[ok], other[ok], surplus[pair][ok] & (more != -1), deficit[pair][ok] & (more != 1)))
            stack.append((level + 1, *map(np.concatenate, zip(*found))))


def _leaf_pairs(order: np.ndarray, leaf: np.ndarray, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of a word in a left leaf and one in its right leaf, ``HELD_PAIRS`` or so at a time."""
    pair, nth = each_of(leaf[left + 1] - leaf[left])
    word = leaf[left][pair] + nth
    from_row = np.where((left == right)[pair], word + 1, leaf[right][pair])
    many = leaf[right + 1][pair] - from_row
    done = np.append(0, np.cumsum(many))
    at = 0
    while at < len(word):
        end = max(at + 1, int(np.searchsorted(done, done[at] + HELD_PAIRS, side="right")) - 1)
        row, nth = each_of(many[at:end])
        yield order[word[at:end][row]], order[from_row[at:end][row] + nth]
        at = end


def one_letter_apart(letters: np.ndarray, offsets: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words a and b differ by exactly one inserted, deleted or replaced letter."""
    size = np.diff(offsets)
    shorter, longer = np.minimum(size[a], size[b]), np.maximum(size[a], size[b])
    same = []
    for from_a, from_b, step in ((offsets[a], offsets[b], 1), (offsets[a + 1] - 1, offsets[b + 1] - 1, -1)):
        equal, active = np.zeros(len(a), dtype=np.int64), np.flatnonzero(shorter)
        while len(active):
            move = step * equal[active]
            active = active[letters[from_a[active] + move] == letters[from_b[active] + move]]
            equal[active] += 1
            active = active[equal[active] < shorter[active]]
        same.append(equal)
    ahead, behind = same
    return (longer - shorter <= 1) & (ahead < longer) & (ahead + behind >= longer - 1)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words of a table (word, n) of distinct words, as (word, near, near_n) in both directions."""
    ready(words)

    def branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, HELD_WORDS):
                batch = whole.slice(at, HELD_WORDS)
                top = letter_counts(*letters_of(batch.column(0)))[:, :TOP]
                word, group = np.nonzero(np.column_stack([np.ones(len(top), bool), top > 0]))
                left = top[word] - (group[:, None] - 1 == np.arange(TOP))
                key = np.zeros(len(word), dtype=np.uint64)
                for column in left.T:
                    key = mixed(key + column.astype(np.uint64) + np.uint64(1))
                rows = batch.take(pa.array(word))
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array((group - 1).astype(np.int8)), *rows.columns],
                                                 ["branch", "spent", "word", "n"])

    def search(held: pa.Table) -> Iterator[pa.RecordBatch]:
        word, n = held["word"].combine_chunks(), held["n"].combine_chunks()
        letters, offsets = letters_of(word)
        for a, b in candidates(letter_counts(letters, offsets), held["spent"].to_numpy().astype(np.int64)):
            near = one_letter_apart(letters, offsets, a, b)
            one, other = pa.array(np.append(a[near], b[near])), pa.array(np.append(b[near], a[near]))
            yield pa.RecordBatch.from_arrays([word.take(one), word.take(other), n.take(other)], ["word", "near", "near_n"])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(part.num_rows for part in held) >= HELD_WORDS:
                rows = pa.Table.from_batches(held)
                branch = rows["branch"].to_numpy()
                whole = int(np.searchsorted(branch, branch[-1]))
                if whole:
                    yield from search(rows.slice(0, whole))
                    held = rows.slice(whole).to_batches()
        if held:
            yield from search(pa.Table.from_batches(held))

    routed = words.select("word", "n").mapInArrow(branches, "branch long, spent byte, word string, n long")
    return routed.repartition("branch").sortWithinPartitions("branch").mapInArrow(pairs, "word string, near string, near_n long")


def spelling_variants(words: DataFrame, letters: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """The more frequent form of every word that looks like a misspelling of it.

    ``words`` has one row per occurrence in its column word, of Latin letters only (as
    ``letter_runs`` gives them); nulls and words of under ``letters`` letters or ``least``
    occurrences are left out.  Words are near if one inserted, deleted or replaced letter makes
    one from the other.  Returns word, form, root, n, n_near and form_n.  The form is the near
    word with the most occurrences (ties: the first in code-point order), if it has ``times`` as
    many as the word itself; root follows forms to the last one and is the word itself without a
    form.  Other columns are ignored, and an empty table gives an empty result.
    """
    counted = saved(words.where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least),
                    "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near"))).alias("best")
    near = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), best)
    form_n = -F.col("best.order")
    found = saved(counted.join(near, "word", "left").withColumn("best", F.when(form_n >= times * F.col("n"), F.col("best"))).select(
        "word", F.col("best.near").alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form_n.alias("form_n")), "word-forms")
    # Each form has several times the occurrences of its word, which bounds the number of steps.
    top, reach = found.agg(F.max("n")).first()[0] or 0, 1
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while least * times ** reach < top:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
        reach *= 2
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
