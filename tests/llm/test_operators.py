"""The training-data operators against brute force, round trips and odd rows.  All texts are made up for these tests."""

from __future__ import annotations

import base64
import collections
import gzip
import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from velolake.llm import bpe, exact_dedup, lattice, line_dedup, mixing, near_dedup, quality, sharding, toxicity, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, source string, size string, digest int, row string, band int"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def odd_rows():
    """Null and empty texts, repeated rows, a null doc_id, white space only, one long text, and a large source."""
    texts = [None, "", "", " \n\t ", "short", prose(1, 9000), "tabs\tand  spaces", "tabs and spaces", "tabs and spaces"]
    rows = [(i, t, "b" if i % 3 else None) for i, t in enumerate(texts)] + [(8, "tabs and spaces", "b"), (None, "no id", "a")]
    rows += [(i, prose(i, 40), "a") for i in range(20, 80)]
    near = prose(20, 40).split()
    near[3] = "changed"
    rows.append((90, " ".join(near), "c"))
    return [(*r, "x", 1, "y", 2) for r in rows]


@pytest.fixture(scope="module")
def docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


def test_exact_copies_and_a_second_batch(spark, docs, odd_rows, tmp_path):
    index = exact_dedup.DigestIndex(spark, f"file://{tmp_path}/index", buckets=4)
    rows = exact_dedup.mark_copies(docs, index, "first").collect()
    groups = collections.defaultdict(list)
    for doc_id, text, *_ in odd_rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    wanted = sorted(
        (str(i), min((x for x in ids if x is not None), default=None), len(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    )
    assert sorted((str(r.doc_id), r.keep_id, r.group_size, r.text_sha256) for r in rows) == wanted
    assert exact_dedup.mark_copies(docs, index, "first").where("kept").count() == sum(r.kept for r in rows)
    later = spark.createDataFrame([(1, "short"), (2, "new text"), (3, "new  text")], "doc_id long, text string")
    assert [(r.doc_id, r.text) for r in exact_dedup.drop_copies(later, index, "second").collect()] == [(2, "new text")]
    assert exact_dedup.mark_copies(later.limit(0), index, "third").count() == 0


def test_near_copies_match_brute_force(docs, no_docs, odd_rows):
    found = {r.doc_id: r.class_id for r in near_dedup.near_copies(docs).collect()}
    assert found[90] == found[20] == 20 and found[0] == found[1] == 0
    assert found[6] == 6 and found[21] == 21
    kept = near_dedup.without_near_copies(docs)
    assert kept.columns == docs.columns and kept.where("doc_id = 90").isEmpty()
    assert near_dedup.near_copies(no_docs).count() == 0


def test_signature_agreement_estimates_weighted_similarity():
    import numpy as np

    def estimate(a, b, places=4000):
        (runs_a, weight_a), (runs_b, weight_b) = ([np.array(x) for x in zip(*sorted(s.items()))] for s in (a, b))
        one, two = (
            near_dedup.signatures(np.zeros(len(r), int), r.astype(np.uint64), w, 1, places) for r, w in ((runs_a, weight_a), (runs_b, weight_b))
        )
        return (one == two).mean()

    a, b = {7: 1, 8: 5, 9: 12, 10: 3}, {7: 2, 8: 4, 9: 3, 11: 1}
    exact = (1 + 4 + 3) / (2 + 5 + 12 + 3 + 1)
    assert abs(estimate(a, b) - exact) < 0.035


def test_links_are_the_pairs_with_enough_overlap(spark):
    def runs(text):
        words = WORD.findall(text)
        return collections.Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))

    # The last two overlap in exactly 4 of 5 runs; others repeat runs a different number of times.
    texts = [" ".join(["a b c d e"] * n) for n in (2, 5, 6, 7, 40)] + ["few words", "a b c d e", "q r s t u v w x y", "q r s t u v w x"]
    frame = spark.createDataFrame([(bytes([i]), t) for i, t in enumerate(texts)], "digest binary, text string")
    pairs = [(i, j) for i in range(len(texts)) for j in range(i)]
    found = near_dedup.linked(
        spark.createDataFrame([(bytes([i]), bytes([j])) for i, j in pairs], "text binary, leader binary"), near_dedup.numbered_runs(frame), 0.8
    )
    wanted = {
        (i, j) for i, j in pairs
        if (runs(texts[i]) & runs(texts[j])).total() / (runs(texts[i]) | runs(texts[j])).total() >= 0.8
    }
    assert {(r.text[0], r.leader[0]) for r in found.collect()} == wanted and (8, 7) in wanted


def test_pairs_within_a_large_family_are_found(spark):
    """Forms filled in from one template: each has one near copy, and is too far from all others."""
    rng, texts = random.Random(4), []
    for pair in range(40):
        places = rng.sample(range(5, 395, 5), 11)
        for own in (places[3:7], places[7:]):
            words = [f"w{i}" for i in range(400)]
            for place in places[:3] + own:
                words[place] = f"pair{pair}"
            texts.append(" ".join(words))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = near_dedup.signed(frame).cache()
    links = near_dedup.near_links(frame, rows, 0.8, leaders_at_once=1, rounds=1)
    classes = collections.defaultdict(set)
    for r in rows.join(near_dedup.components(links).withColumnRenamed("text", "digest"), "digest").collect():
        classes[bytes(r["class"])].add(r.doc_id)
    assert sorted(map(sorted, classes.values())) == [[i, i + 1] for i in range(0, 80, 2)]


def test_mix_meets_targets_and_repeats(docs, no_docs):
    options = {"block_words": 8, "seed": 3}
    sized = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    rows = mixing.Mix(sized, [5, 2, 1], **options).words_taken().collect()
    assert len(rows) == docs.count()
    taken, targets = collections.Counter(), {}
    for r in rows:
        taken[r.source_size] += r.taken
        targets[r.source_size] = r.target
        assert r.taken <= 3 * r.size
    assert sum(targets.values()) == pytest.approx(sum(r.size for r in rows))
    for size, target in targets.items():
        assert abs(taken[size] - target) <= 12
    pieces = mixing.mixed_texts(docs, [5, 2, 1], **options)
    assert pieces.columns == docs.columns
    words = sum(len(WORD.findall(r.text)) for r in pieces.collect())
    assert abs(words - sum(taken.values())) <= 24
    assert mixing.mixed_texts(no_docs, [5, 2, 1]).count() == 0


def test_permutation_is_one_to_one(spark):
    for n in (1, 2, 7, 1000):
        assert spark.range(n).select(mixing.shuffled(F.col("id"), F.lit(n), F.lit(5)).alias("x")).distinct().where(f"x >= 0 AND x < {n}").count() == n


def test_shards_keep_equal_texts_together(docs, no_docs, odd_rows):
    rows = sharding.shard_documents(docs.where("doc_id IS NULL OR doc_id != 5"), shards=4).collect()
    assert len(rows) == len(odd_rows) - 1
    by_text, sizes, slots = collections.defaultdict(set), collections.Counter(), collections.defaultdict(list)
    for r in rows:
        by_text[r.text_crc32].add(r.shard)
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(len(s) == 1 for s in by_text.values())
    assert max(sizes.values()) - min(sizes.values()) < 200
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(no_docs).count() == 0


def test_archives_round_trip_and_salvage(spark, tmp_path):
    pages = [(3, "http://a/ b", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://b", None), (4, "http://c", ""), (5, "x", "WARC/1.1\r\n\r\n")]
    path = f"{tmp_path}/archives"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), f"file://{path}")
    rows = {r.record_id: r for r in warc.read_archives(spark, f"file://{path}").collect()}
    assert all(r.problem is None for r in rows.values()) and len(rows) == 5
    digest = base64.b32encode(hashlib.sha1("<p>é</p>".encode()).digest()).decode()
    copy = rows["<urn:x-page:3>"]
    assert (copy.record_type, copy.refers_to, copy.payload_digest, copy.payload_bytes) == ("revisit", "<urn:x-page:1>", digest, 9)
    assert rows["<urn:x-page:4>"].refers_to == "<urn:x-page:2>" and bytes(rows["<urn:x-page:5>"].payload) == b"WARC/1.1\r\n\r\n"

    name = next(f for f in os.listdir(path) if f.startswith("part-") and os.path.getsize(f"{path}/{f}"))
    zipped = open(f"{path}/{name}", "rb").read()
    for content in (zipped, gzip.decompress(zipped)):
        whole = [r for r in warc.salvaged(content)]
        hurt = bytearray(content)  # deliberately damaged in the second record
        at = whole[1]["offset"]
        hurt[at + 40 : at + 60] = b"?" * 20
        found = list(warc.salvaged(bytes(hurt)))
        lost = [r for r in found if r.get("problem")]
        assert [r["record_id"] for r in found if not r.get("problem")] == [r["record_id"] for i, r in enumerate(whole) if i != 1]
        assert len(lost) == 1 and lost[0]["offset"] == at and lost[0]["length"] >= whole[1]["length"]
    assert list(warc.salvaged(zipped[: len(zipped) // 2]))[-1]["problem"]


def test_quality_measures_match_brute_force(spark, no_docs):
    texts = [None, "", "a b c d e", "a b c d e f a b c d e x", "x\nx\n\n \nx y\nx", "## %% $", " ".join("ab cd ef gh ij".split() * 4), prose(2, 300)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality.measured(frame).collect():
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = collections.Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        wanted = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == wanted, text
    order = quality.rule_order(quality.measured(frame), quality.RULES, 5)
    failures = [quality.measured(frame).select(quality.first_failure(quality.RULES, o).isNull()).collect() for o in (order, order[::-1])]
    assert failures[0] == failures[1]
    assert quality.measured(no_docs).count() == 0


def test_bpe_equals_reference_library_and_round_trips(spark, docs, odd_rows):
    import tiktoken

    vocabulary = bpe.read_vocabulary("byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    texts = ["Don't  stop\n\n  now 123 é漢字🎈", "x" * 3000] + ["".join(chr(rng.choice([32, 39, 10, rng.randrange(33, 0x600)])) for _ in range(60)) for _ in range(300)]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(-1, None)], "doc_id long, text string")
    encoded = bpe.encode_documents(frame, vocabulary)
    assert {r.doc_id: list(r.ids) for r in encoded.collect()} == {-1: []} | {i: library.encode_ordinary(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.text for r in bpe.decode_documents(encoded, vocabulary).collect()} == {-1: ""} | dict(enumerate(texts))


def test_toxicity_search_is_exact_and_learns(spark):
    rng = random.Random(5)
    rows = [(i, prose(i, 30) + (" " + rng.choice(["grumbleton", "grumbles", "snarkful"]) if i % 4 == 0 else "")) for i in range(400)]
    frame = spark.createDataFrame(rows + [(1000, None), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.learned(frame, labels)
    scores = {r.doc_id: r.s for r in frame.select("doc_id", toxicity.toxicity(model, F.col("text"))["score"].alias("s")).collect()}
    assert all((scores[i] >= 0.3) == (i % 4 == 0) for i in range(300, 400)) and scores[1000] < 0.3
    vector = model.vector(["grumbles", "snarkful"])
    brute = sorted((-sum(w * model.postings[t][i] for t, w in vector.items()), i) for i in range(len(model.ids)))
    assert [i for _, i in model.search(vector)] == [i for _, i in brute[: model.nearest]]
    assert toxicity.without_toxic(frame, toxicity.learned(frame, labels.limit(0))).count() == 402


def test_toxic_words_of_a_rare_language_count(spark):
    def text(i):
        insult = "grumbleton" if i % 7 == 0 else "zurrivolo" if i % 70 == 3 else ""
        # A chance hit in a long clean text, as in a quotation.
        return f"{prose(i, 400)} zurrivolo" if i % 500 == 1 else f"{prose(i, 30)} {insult} {insult}"

    toxic = {i for i in range(1200) if i % 500 != 1 and (i % 7 == 0 or i % 70 == 3)}
    frame = spark.createDataFrame([(i, text(i)) for i in range(1200)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i in toxic)) for i in range(1000)], "doc_id long, toxic int")
    model = toxicity.learned(frame, labels)
    assert {i for i in range(1000, 1200) if model.verdict(text(i))["score"] >= 0.3} == {i for i in toxic if i >= 1000}


def test_site_lines(spark, no_docs):
    pages = [(i, f"https://Site.example/{i}", f"<div>Menu</div><p>page <b>{i}</b></p>") for i in range(6)] + [(9, None, None), (10, "http://other", "<p>Menu</p>")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: (r.text, r.dropped_lines) for r in line_dedup.without_boilerplate(frame).collect()}
    assert found[3] == ("page 3", 1) and found[9] == ("", 0) and found[10] == ("Menu", 0)
    assert line_dedup.without_boilerplate(frame.limit(0)).count() == 0


def test_lattice_sums_all_segmentations(docs, no_docs):
    import numpy as np

    vocabulary = bpe.read_vocabulary("piece_bpe_32k.model")
    model = lattice.Lattice(vocabulary, np.arange(32000) % 7, 10)

    def all_ways(text):
        if not text:
            return 1.0
        ways = sum(np.exp(model.pieces[text[:n]]) * all_ways(text[n:]) for n in range(1, len(text) + 1) if text[:n] in model.pieces)
        return ways if text[0] in model.pieces else ways + np.exp(sum(model.bytes[b] for b in text[0].encode())) * all_ways(text[1:])

    for word in ("the", "lattice", "xé", "🎈a"):
        assert model[word.encode()] == pytest.approx(np.log(all_ways("▁" + word)))
    both = [lattice.likelihoods(docs, F.col("doc_id") != 21, vocabulary, frequent_words=n).orderBy("doc_id", "base_score").collect() for n in (0, 10_000)]
    for few, many in zip(*both):
        assert few.n_known == many.n_known and few.base_score == pytest.approx(many.base_score) and few.score == pytest.approx(many.score)
    assert lattice.likelihoods(no_docs, F.lit(True), vocabulary).count() == 0
