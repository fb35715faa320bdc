"""Formatted conversations give back their turns, and the loss mask covers the learnt texts exactly."""

from __future__ import annotations

import os

import numpy as np
import pytest

from pricelens.llm import chat_format, queries

SCHEMA = "conv_id long, turn int, role string, text string, formatted string"
# Invented chat turns: control strings, escapes, white space at the ends, characters of several bytes.
TURNS = [
    (1, 1, "assistant", "  é<|end|><|turn|>user<|says|>\\<|\\\\ 👍\n "),
    (1, 0, "user", "<|endoftext|> hello </turn>"),
    (1, 2, "user", None),
    (1, 3, "assistant", ""),
    (1, 4, "assistant", "|> last <"),
    (2, None, None, "no role"),
    (3, 5, "assistant", "same"),
    (3, 5, "assistant", "same"),
    (4, 0, "system", "only a system turn"),
    (5, 0, "user", "long"),
    (5, 1, "assistant", "word 漢字 " * 40_000),
    (None, 0, "assistant", "without an id"),
    (None, 0, "user", "another without an id"),
]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def chats(spark, tokenizer_file):
    rows = spark.createDataFrame([(*turn, "x") for turn in TURNS], SCHEMA)
    made = chat_format.chat_examples(rows, tokenizer_file)
    return made.select("*", chat_format.read_turns("formatted").alias("turns")).collect()


def _said(conv_id):
    turns = [t for t in TURNS if t[0] == conv_id]
    return [(r or "", t or "") for _, _, r, t in sorted(turns, key=lambda t: t[1] or 0)]


def test_every_turn_is_read_back(chats):
    named = {c["conv_id"]: [tuple(t) for t in c["turns"]] for c in chats if c["conv_id"] is not None}
    assert named == {i: _said(i) for i in range(1, 6)}
    assert sorted(len(c["turns"]) for c in chats if c["conv_id"] is None) == [1, 1]


def test_masked_tokens_decode_to_the_learnt_texts(chats, tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.add_special_tokens([chat_format.TURN, chat_format.SAYS, chat_format.END])
    for chat in chats:
        ids, mask = np.array(chat["token_ids"]), np.array(chat["loss_mask"])
        assert len(ids) == len(mask)
        assert tokenizer.decode(ids, skip_special_tokens=False) == chat["formatted"]
        said = [chat_format.escaped(t["text"]) for t in chat["turns"] if t["role"] == "assistant" and t["text"]]
        assert tokenizer.decode(ids[mask]) == "".join(said)
        assert chat["learnt"] == said


def test_other_roles_can_be_learnt(spark, tokenizer_file):
    rows = spark.createDataFrame([(*turn, "x") for turn in TURNS if turn[0] == 4], SCHEMA)
    assert chat_format.chat_examples(rows, tokenizer_file, ("system",)).first()["learnt"] == ["only a system turn"]


def test_digests_cover_the_learnt_texts(spark, tokenizer_file):
    import hashlib

    rows = spark.createDataFrame([(*turn, "x") for turn in TURNS], SCHEMA)
    digests = {r["conv_id"]: r for r in queries.chat_digests(rows, tokenizer_file).collect() if r["conv_id"]}
    for conv_id, found in digests.items():
        learnt = "".join(text for role, text in _said(conv_id) if role == "assistant")
        turns = "".join(f"{role}\n{text}\n" for role, text in _said(conv_id))
        assert (found["n_turns"], found["loss_chars"]) == (len(_said(conv_id)), len(learnt))
        assert found["loss_sha256"] == hashlib.sha256(learnt.encode()).hexdigest()
        assert found["turns_sha256"] == hashlib.sha256(turns.encode()).hexdigest()


def test_no_conversations_give_no_examples(spark, tokenizer_file):
    assert queries.chat_digests(spark.createDataFrame([], SCHEMA), tokenizer_file).count() == 0


def test_token_ranges_of_spans():
    tokens = np.array([(0, 3), (3, 5), (5, 6), (5, 6), (6, 9)])
    spans = np.array([(3, 6), (6, 6), (6, 9)])
    assert chat_format.token_ranges(tokens, spans).tolist() == [[1, 4], [4, 4], [4, 5]]
