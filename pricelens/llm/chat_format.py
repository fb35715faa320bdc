"""Chat formatting: conversations as training text, with a mask over the tokens that a model learns.

A conversation is rendered whole and encoded once. The tokenizer gives the place of every token in the
text, so the tokens of each learnt turn are found by binary search. Turn marks are special tokens, which
never merge with their surroundings; the mask therefore begins and ends exactly with a turn's text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
LEARNT_ROLES = ("assistant",)
#: Formatted characters after which a task hands on what it has.
SLICE_CHARS = 4 << 20


def chat_examples(
    conversations: DataFrame, tokenizer_file: str, learnt_roles: tuple[str, ...] = LEARNT_ROLES
) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``token_ids``, ``loss_mask`` and ``learnt``.

    ``conversations`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    ``tokenizer_file`` is a ``tokenizer.json``; the turn marks get the ids after its own. ``loss_mask`` has a
    value per token. ``learnt`` lists the text under the mask, a piece for each learnt turn that isn't empty.

    Rows are ordered by turn (null first), then role and text; repeated rows are turns of their own. A null
    role or text is empty. A row without ``conv_id`` is a conversation by itself. A conversation must fit in
    one row.
    """
    alone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    turns = conversations.select(
        "conv_id", alone.alias("alone"),
        F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]).alias("said"),
    )
    chats = turns.groupBy("conv_id", "alone").agg(F.sort_array(F.collect_list("said")).alias("turns"))
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = _encoder(file.read(), frozenset(learnt_roles))
    made = "formatted string, token_ids array<int>, loss_mask array<boolean>, learnt array<string>"
    conv_id = conversations.schema["conv_id"].dataType.simpleString()
    return chats.select("conv_id", "turns").mapInArrow(encoder, f"conv_id {conv_id}, {made}")


def escaped(text: str) -> str:
    """``text`` without anything that reads as a mark; :func:`unescaped` gives it back."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescaped(text: Column | str) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def read_turns(formatted: Column | str) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    turns = F.slice(F.split(formatted, _literal(TURN)), 2, 1 << 30)
    return F.transform(
        F.transform(turns, lambda turn: F.split(F.replace(turn, F.lit(END), F.lit("")), _literal(SAYS))),
        lambda parts: F.struct(unescaped(parts[0]).alias("role"), unescaped(parts[1]).alias("text")),
    )


def _literal(mark: str) -> str:
    return rf"\Q{mark}\E"


def _encoder(tokenizer_json: str, learnt_roles: frozenset[str]) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.add_special_tokens([TURN, SAYS, END])
        for batch in batches:
            begin, chars, made = 0, 0, []
            for row, turns in enumerate(batch.column("turns"), start=1):
                made.append(_example(tokenizer, turns.as_py(), learnt_roles))
                chars += len(made[-1][0])
                if chars > SLICE_CHARS or row == batch.num_rows:
                    columns = [pa.array(values, kind) for values, kind in zip(zip(*made), _MADE)]
                    names = ["conv_id", "formatted", "token_ids", "loss_mask", "learnt"]
                    yield pa.RecordBatch.from_arrays([batch.column("conv_id").slice(begin, row - begin), *columns], names)
                    begin, chars, made = row, 0, []

    return encode


_MADE = (pa.string(), pa.list_(pa.int32()), pa.list_(pa.bool_()), pa.list_(pa.string()))


def _example(tokenizer, turns: list[dict], learnt_roles: frozenset[str]) -> tuple:
    """The formatted text of ``turns``, its token ids, their mask, and the text under the mask."""
    pieces, spans, at = [], [], 0
    for turn in turns:
        head, text = f"{TURN}{escaped(turn['role'])}{SAYS}", escaped(turn["text"])
        begin = at + len(head)
        at = begin + len(text) + len(END)
        pieces += [head, text, END]
        if turn["role"] in learnt_roles:
            spans.append((begin, begin + len(text)))
    formatted = "".join(pieces)
    encoding = tokenizer.encode(formatted, add_special_tokens=False)
    offsets = np.array(encoding.offsets, dtype=np.int64).reshape(-1, 2)
    mask, learnt = np.zeros(len(offsets), dtype=bool), []
    for first, end in token_ranges(offsets, np.array(spans, dtype=np.int64).reshape(-1, 2)):
        if first < end:
            mask[first:end] = True
            learnt.append(formatted[offsets[first, 0] : offsets[end - 1, 1]])
    return formatted, np.array(encoding.ids, dtype=np.int32), mask, learnt


def token_ranges(tokens: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """The first token of each span and the one after its last; both hold ascending (begin, end) rows."""
    first = np.searchsorted(tokens[:, 1], spans[:, 0], side="right")
    return np.stack((first, np.searchsorted(tokens[:, 0], spans[:, 1], side="left")), axis=1)
