"""Source mixing and the scan of flat token files."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pricelens.llm.mixing import copies_to_take, mixed_documents
from pricelens.llm.token_scan import document_token_counts, token_file_blocks


def _targets(sizes):
    """Weights shared out again and again until no source is above three times its size."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, target, open_sources, left = {s: i % 3 + 1 for i, s in enumerate(order)}, {}, set(order), sum(sizes.values())
    while True:
        share = {s: left * weight[s] / sum(weight[o] for o in open_sources) for s in open_sources}
        over = {s for s in open_sources if share[s] > 3 * sizes[s]}
        if not over:
            return target | share
        target |= {s: 3 * sizes[s] for s in over}
        open_sources -= over
        left -= sum(3 * sizes[s] for s in over)


def test_mix_meets_its_targets(spark, no_documents):
    chance = random.Random(7)
    counts = {None: 40, "a": 400, "b": 5, "c": 90}
    rows = [(s, " w" * chance.randint(0, 30)) for s, n in counts.items() for _ in range(n)]
    documents = spark.createDataFrame([(i, t, s, 0) for i, (s, t) in enumerate(rows)], "doc_id long, text string, source string, slice int")
    taken = copies_to_take(documents).collect()
    sizes = {s: sum(r.size for r in taken if r.source == s) for s in counts}
    expected = _targets(sizes)
    assert len(taken) == len(rows) and max(r.copies for r in taken) <= 3
    for source in counts:
        own = [r for r in taken if r.source == source]
        assert {r.source_size for r in own} == {sizes[source]}
        assert own[0].target == pytest.approx(expected[source])
        assert abs(sum(r.size * r.copies for r in own) - expected[source]) <= 30
    assert sorted(copies_to_take(documents).collect(), key=repr) == sorted(taken, key=repr)
    mixed = mixed_documents(documents)
    assert mixed.count() == sum(r.copies for r in taken) and mixed.columns == [*documents.columns, "copy"]
    assert copies_to_take(no_documents).count() == 0


def test_token_counts_survive_a_round_trip_through_files(spark, tmp_path):
    chance = random.Random(8)
    expected = []
    for name, lengths in {"one": [0, 5, 0, 900, 3], "two": [chance.randint(0, 60) for _ in range(200)], "none": []}.items():
        tokens, start = [], 0
        for i, n in enumerate(lengths):
            expected.append((name, i, start, n, name != "one" or i < 4))
            tokens += [7] * n + [9] * expected[-1][-1]
            start += n + 1
        np.array(tokens, dtype="<u2").tofile(tmp_path / name)
    blocks = token_file_blocks(spark, str(tmp_path), block_bytes=64)
    got = document_token_counts(blocks, separator=9).collect()
    assert sorted((r.file.rsplit("/", 1)[1], *r[1:]) for r in got) == sorted(expected)
