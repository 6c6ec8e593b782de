"""Token ids of whole Arrow batches of texts, and texts of token ids, under a BPE vocabulary.

The byte-level vocabulary splits a text before it merges bytes, and a white-space run always begins a new
part.  A text can therefore be cut before the last white-space character of every run, and each
piece has the same ids wherever it stands.  Pieces repeat a lot, so each different one is encoded
once per worker and its ids are copied into place with array operations.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skein.llm.texts import held_for_stage, span_hashes, word_bounds

VOCABULARY = "byte_bpe_50k.tiktoken"
KEPT_IDS = 1 << 22
HASHED_BYTES = 512
# How this vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space beyond ASCII can join a run of spaces, so such texts are encoded in one piece.
WIDE_SPACE = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def in_a_row(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in one array, and the length of each list."""
    size = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter(chain.from_iterable(ids), np.uint32, int(size.sum())), size


class KnownPieces:
    """An encoder that remembers the ids of the pieces it has seen, up to ``KEPT_IDS`` ids.

    ``encode`` gives the ids of many pieces in a row, and how many each piece has.  ``pieces`` cuts texts into stretches that have
    the same ids wherever they stand.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 pieces: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]):
        self.encode, self.pieces = encode, pieces
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        flat, size = self.encode(pieces)
        at = len(self.pool) + np.cumsum(size) - size
        place = np.searchsorted(self.keys, keys)
        self.keys, self.at, self.size = (np.insert(old, place, new) for old, new in (
            (self.keys, keys), (self.at, at), (self.size, size)))
        self.pool = np.concatenate([self.pool, flat])

    def ids(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with ``end_id`` after it, and where each text's ids begin.

        Names of special tokens inside a text are ordinary text.
        """
        starts, ends = self.pieces(data, offsets)
        keys = span_hashes(data, starts, ends)
        for i in np.flatnonzero(ends - starts >= HASHED_BYTES):
            digest = hashlib.blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
            keys[i] = int.from_bytes(digest, "little")
        distinct, where, number = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.pool) > KEPT_IDS:
            self.forget()
        new = distinct[~np.isin(distinct, self.keys, assume_unique=True)]
        if len(new):
            raw, first = data.tobytes(), where[np.searchsorted(distinct, new)]
            self.learn(new, [raw[a:b].decode("utf-8") for a, b in zip(starts[first].tolist(), ends[first].tolist())])
        known = np.searchsorted(self.keys, distinct)
        size = self.size[known][number]
        done = np.append(0, np.cumsum(size))
        flat = self.pool[np.repeat(self.at[known][number] - done[:-1], size) + np.arange(done[-1])]
        last = done[np.searchsorted(starts, offsets[1:])]
        return np.insert(flat, last, np.uint32(end_id)), np.append(0, last + np.arange(1, len(offsets)))


class ByteTokens(KnownPieces):
    """The byte-level vocabulary of a rank file; ``size_of_vocabulary`` counts the end-of-text id too."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encode = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        super().__init__(lambda parts: in_a_row([encode(part) for part in parts]), pieces)
        self.size_of_vocabulary = len(ranks) + 1
        tokens = sorted(ranks, key=ranks.get)
        self.token_ends = np.cumsum([len(token) for token in tokens])
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def texts(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The texts of consecutive parts of ``ids``."""
        before = np.append(0, self.token_ends)
        size = before[ids + 1] - before[ids]
        done = np.append(0, np.cumsum(size))
        data = self.token_bytes[np.repeat(before[ids] - done[:-1], size) + np.arange(done[-1])]
        return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(done[offsets]), pa.py_buffer(data))


def pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of the pieces that can be encoded on their own, in order."""
    starts, ends, _ = word_bounds(data, offsets)
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    cut[starts - ~cut[starts]] = True
    cut[ends] = True
    column = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(np.ascontiguousarray(offsets)),
                                              pa.py_buffer(np.ascontiguousarray(data)))
    for row in np.flatnonzero(pc.match_substring_regex(column, WIDE_SPACE).to_numpy(zero_copy_only=False)):
        cut[offsets[row] + 1:offsets[row + 1]] = False
    bounds = np.flatnonzero(cut)
    return bounds[:-1], bounds[1:]


@held_for_stage
def byte_tokens(path: str | None = None) -> ByteTokens:
    """The encoder of a rank file; by default ``VOCABULARY`` in the folder that TOKENIZER_DIR names."""
    return ByteTokens(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
