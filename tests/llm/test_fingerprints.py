"""Fingerprints against exact likeness of word runs.  All texts are made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from velolake.llm import fingerprints


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 6))) for _ in range(words)]


def exact(one: str, other: str) -> float:
    one, other = ({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} for w in (one.split(), other.split()))
    return len(one & other) / len(one | other)


def edited_pairs(words: int) -> list[tuple[str, str]]:
    """Texts of ``words`` words beside copies with more and more of their end replaced."""
    pairs = []
    for seed in range(60):
        text, kept = prose(seed, words), words * seed // 60
        pairs.append((" ".join(text), " ".join(text[:kept] + prose(seed + 1000, words - kept))))
    return pairs


@pytest.mark.parametrize("words, error", [(12, 0.12), (60, 0.05), (3000, 0.02)])
def test_likeness_is_close_to_the_exact_one_and_unbiased(words, error):
    pairs = edited_pairs(words)
    one, other = (fingerprints.fingerprints(texts) for texts in zip(*pairs))
    off = fingerprints.likenesses(one, other) - [exact(*p) for p in pairs]
    assert np.sqrt((off**2).mean()) < error
    assert abs(off.mean()) < error / 2


def test_short_and_empty_texts():
    texts = [None, "", " \n", "one", "one", "two", " ".join(prose(1, 300))]
    prints = fingerprints.fingerprints(texts)
    near = [[fingerprints.likenesses(a[None], b[None])[0] for b in prints] for a in prints]
    same = [0, 0, 0, 3, 3, 5, 6]
    for i, a in enumerate(same):
        for j, b in enumerate(same):
            assert near[i][j] == 1 if a == b else near[i][j] < 0.15
    assert fingerprints.fingerprints([]).shape == (0, 256)


def test_filling_few_and_many_bins_follows_one_order():
    least = fingerprints.least_hashes(np.arange(40, dtype=np.uint64) * fingerprints.STEP, np.array([40]))
    assert (fingerprints.densified(least, few=0) == fingerprints.densified(least, few=1024)).all()


def test_columns(spark):
    rows = [(1, "a b c d e f"), (2, None), (2, "a b c d e f")]
    frame = spark.createDataFrame(rows, "id long, text string").withColumn("print", fingerprints.fingerprint(F.col("text")))
    first, empty, again = frame.orderBy("id", F.col("text").isNotNull()).collect()
    assert first.print == again.print != empty.print and len(first.print) == 512
    known = spark.createDataFrame([(first.print, again.print), (first.print, None)], "one string, other string")
    assert [r[0] for r in known.select(fingerprints.likeness(F.col("one"), F.col("other"))).collect()] == [1.0, None]


def test_versions_in_order(spark):
    """Five visits to a page, its wording drifting, with clashing column names beside the texts."""
    words = prose(3, 400)
    texts = [" ".join(words[i * 40 : i * 40 + 200]) for i in range(5)]
    frame = spark.createDataFrame([(i, t, texts[0], "x") for i, t in enumerate(texts)], "visit long, text string, edited string, near string")
    rows = fingerprints.compared(frame.coalesce(1).sortWithinPartitions("visit")).collect()
    assert [r.visit for r in rows] == [0, 1, 2, 3, 4] and rows[4].near_next is None and rows[0].near == "x"
    for i, row in enumerate(rows):
        assert row.near_other == pytest.approx(exact(texts[i], texts[0]), abs=0.08)
        if i < 4:
            assert row.near_next == pytest.approx(exact(texts[i], texts[i + 1]), abs=0.08)
    assert fingerprints.compared(frame.limit(0)).count() == 0
