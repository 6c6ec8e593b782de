"""Chat conversations as token ids with a loss mask.

Roles and texts are encoded by themselves and joined by reserved ids above the vocabulary, so no
text can produce a control token.  Control strings that occur in a text are escaped as well, so
that the conversation can also be written out as plain text and read back.  Where a segment lies
in its conversation, and which ids the loss covers, follows from running sums of segment lengths.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from skein.llm.byte_tokens import byte_tokens
from skein.llm.texts import SLICE_BYTES, list_rows, ready, slices, utf8

CONTROLS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
_ESCAPE = (r"<(\\*)\|", r"<\1\\|")
_UNESCAPE = (r"<(\\*)\\\|", r"<\1|")


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, also where there are some already."""
    return re.sub(*_ESCAPE, text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(*_UNESCAPE, text)


def format_chats(conversations: DataFrame, learned_role: str = "assistant", tokenizer: str | None = None) -> DataFrame:
    """One row per turn: conv_id, place, ids, start, loss_from and loss_to.

    The ids of a conversation are those of its turns in order of place; start, loss_from and
    loss_to count from the conversation's first id.  The loss covers exactly the texts of
    ``learned_role``.  Turns are ordered by turn, then role, then text; a null turn comes first,
    and repeated rows stay repeated.  A null role or text counts as empty.  Rows with a null
    conv_id form one conversation; other columns are ignored.  ``tokenizer`` is the rank file of a
    byte-level vocabulary that every worker can read; by default the one that ``byte_tokens`` names.

    Only the texts are shuffled.  They are encoded in order, about 1 MB at a time, so neither a long
    conversation nor a long text needs more memory than its longest turn.
    """
    ready(conversations)
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = byte_tokens(tokenizer)
        opens, middle, closes = (model.size_of_vocabulary + i for i in range(len(CONTROLS)))
        current, turns_before, ids_before = None, 0, 0
        for batch in batches:
            for rows, _, _ in slices(batch):
                many = rows.num_rows
                heads, head_at = model.ids(*utf8(pc.replace_substring_regex(rows.column(2), *_ESCAPE)), middle)
                bodies, body_at = model.ids(*utf8(pc.replace_substring_regex(rows.column(3), *_ESCAPE)), closes)
                head, body = np.diff(head_at), np.diff(body_at)
                first = np.append(0, np.cumsum(1 + head + body))
                ids = np.empty(first[-1], dtype=np.int32)
                ids[first[:-1]] = opens
                ids[np.repeat(first[:-1] + 1 - head_at[:-1], head) + np.arange(len(heads))] = heads
                ids[np.repeat(first[:-1] + 1 + head - body_at[:-1], body) + np.arange(len(bodies))] = bodies

                known = rows.column(0).is_valid().to_numpy(zero_copy_only=False)
                conversation = rows.column(0).fill_null(0).to_numpy()
                begins = np.ones(many, dtype=bool)
                begins[1:] = (conversation[1:] != conversation[:-1]) | (known[1:] != known[:-1])
                begins[0] = current != (conversation[0], known[0])
                begin = np.maximum.accumulate(np.where(begins, np.arange(many), -1))
                goes_on = begin < 0
                place = np.arange(many) - np.maximum(begin, 0) + goes_on * turns_before
                start = first[:-1] - first[np.maximum(begin, 0)] + goes_on * ids_before
                current, turns_before, ids_before = (conversation[-1], known[-1]), place[-1] + 1, start[-1] + first[-1] - first[-2]

                loss_from = start + 1 + head
                learned = pc.equal(rows.column(2), learned_role).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array((place + 1).astype(np.int32)), list_rows(ids, first), pa.array(start),
                     pa.array(loss_from), pa.array(loss_from + learned * (body - 1))],
                    ["conv_id", "place", "ids", "start", "loss_from", "loss_to"])

    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        encode, "conv_id long, place int, ids array<int>, start long, loss_from long, loss_to long")


def read_batches(batches: Iterator[pa.RecordBatch], tokenizer: str | None = None) -> Iterator[pa.RecordBatch]:
    """What ``read_chats`` does with the rows of one task."""
    model = byte_tokens(tokenizer)
    opens, middle = model.size_of_vocabulary, model.size_of_vocabulary + 1
    most = SLICE_BYTES // 4

    def plain(ids: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """The text of each stretch of ids, and its length before control strings are restored."""
        size = end - begin
        at = np.append(0, np.cumsum(size))
        written = model.texts(ids[np.repeat(begin - at[:-1], size) + np.arange(at[-1])], at)
        return pc.replace_substring_regex(written, *_UNESCAPE).cast(pa.string()), pc.utf8_length(written)

    for batch in batches:
        bounds, row = batch.column(2).offsets.to_numpy().astype(np.int64), 0
        while row < batch.num_rows:
            end = min(max(int(np.searchsorted(bounds, bounds[row] + most, side="right")) - 1, row + 1), batch.num_rows)
            rows = batch.slice(row, end - row)
            ids, first = rows.column(2).flatten().to_numpy(), bounds[row:end + 1] - bounds[row]
            row = end
            start, low, high = (rows.column(i).to_numpy() for i in (3, 4, 5))
            cut = np.flatnonzero(ids == middle)
            role, role_chars = plain(ids, np.flatnonzero(ids == opens) + 1, cut)
            text, text_chars = plain(ids, cut + 1, first[1:] - 1)
            learned, _ = plain(ids, first[:-1] + low - start, first[:-1] + high - start)
            chars = pc.add(pc.add(role_chars, text_chars), sum(map(len, CONTROLS)))
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), role, text, learned, chars.cast(pa.int64())],
                                             ["conv_id", "place", "role", "text", "learned", "chars"])


def read_chats(formatted: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Turn formatted ids back into text: conv_id, place, role, text, learned (text under the mask) and chars.

    ``chars`` is the length of the turn as plain text, control and escaped strings included.
    Rows keep their order and their partitions.
    """
    ready(formatted)
    return formatted.mapInArrow(lambda batches: read_batches(batches, tokenizer),
                                "conv_id long, place int, role string, text string, learned string, chars long")
