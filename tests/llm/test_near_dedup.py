"""Near-duplicate classes of larger made-up collections against brute force."""

from __future__ import annotations

import collections
import random

import pytest

from velolake.llm import near_dedup


def overlap(one, other):
    one, other = (collections.Counter(tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))) for w in (one.split(), other.split()))
    return (one & other).total() / (one | other).total()


def families(seed):
    """Edited copies of a few originals of similar wording, from nearly equal to clearly different, and of several lengths."""
    rng, texts = random.Random(seed), []
    base = [f"w{rng.randrange(3000)}" for _ in range(260)]
    for family in range(4):
        original = list(base)
        for place in range(0, 260, 17):
            original[place] = f"f{family}"
        for _ in range(22):
            words = original[: rng.choice([200, 230, 260])]
            for place in rng.sample(range(len(words)), rng.randint(0, 6)):
                words[place] = rng.choice(["x", "y", f"own{rng.random()}"])
            texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_links_between_classes_match_all_pairs(spark, seed):
    """Texts are spread over made-up classes, so that links of every kind lead across."""
    texts = families(seed)
    frame = spark.createDataFrame([(bytes([i]), t) for i, t in enumerate(texts)], "digest binary, text string")
    groups = spark.createDataFrame([(bytes([i]), bytes([200 if i % 3 else i])) for i in range(len(texts))], "text binary, class binary")
    found = near_dedup.links_between(groups, near_dedup.numbered_runs(frame), 0.8).collect()
    apart = [(i, j) for i in range(len(texts)) for j in range(i) if not (i % 3 and j % 3)]
    wanted = {(i, j) for i, j in apart if overlap(texts[i], texts[j]) >= 0.8}
    assert {tuple(sorted((r.text[0], r.leader[0]), reverse=True)) for r in found} == wanted and len(wanted) > 50


def test_rows_without_an_id_go_only_as_copies(spark):
    words = [f"w{i}" for i in range(80)]
    near = " ".join([*words[:40], "changed", *words[41:]])
    rows = [(None, near), (None, "some other text"), (None, None), (3, " ".join(words)), (4, "a text of its own"), (4, "another text"), (5, "another text")]
    kept = near_dedup.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [rows[i] for i in (1, 2, 3, 4, 5)]))


def test_texts_of_a_large_bucket_meet_its_leaders_in_one_row_each(spark, monkeypatch):
    """Many near copies of one made-up text, so that every text matches all leaders of its buckets."""
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join([*words[:at], f"own{at}", *words[at + 1 :]]) for at in range(0, 200, 4)]
    kept, staged = {}, near_dedup.staged

    def counted(frame, label):
        kept.setdefault(label, []).append(staged(frame, label))
        return kept[label][-1]

    monkeypatch.setattr(near_dedup, "staged", counted)
    found = near_dedup.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.class_id, r.class_size) for r in found} == {(0, 50)}
    assert kept["compared"][0].count() == kept["members"][0].count() > 500
