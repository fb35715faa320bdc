"""Small made-up corpora with odd rows for the corpus operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, source string, row string, begin int"


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Random words with copies, near copies, shared passages, and null, empty and blank texts."""
    chance = random.Random(3)
    word = lambda: "".join(chance.choice("abcdefgé") for _ in range(chance.randint(1, 11)))
    made = {i: " ".join(word() for _ in range(chance.randint(1, 160))) for i in range(40)}
    passage = " ".join(word() for _ in range(45))
    for i in range(40, 52):
        made[i] = f"{made[i - 40]}\n{passage}  {made[i - 30]}"
    made[52] = made[41]
    made[53] = made[41].replace(" ", " X ", 1)
    made |= {54: None, 55: "", 56: " \n\t ", 57: "Ab,c-D", 58: "a b " * 60, 59: "word " * 3000}
    return made


@pytest.fixture(scope="session")
def corpus(spark, texts):
    """The texts as documents, with a null source and columns named like ones the operators use inside."""
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "x", i) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
