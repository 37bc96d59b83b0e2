"""Repair of transcripts against a search over all edits.  The chat turns are made up for these tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from velolake.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, piece string, marks int, edits int, conversation string"


def cheapest(rows):
    """Expected result for the ordered (turn, role, text) of one transcript, from all edits in the order of cost and letters."""
    seen, faults = set(), []
    for _, role, text in rows:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    ways, closed = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, lines = heapq.heappop(ways)
        if at == len(rows) and re.fullmatch(r"(s?(ua)+)?", roles):
            break
        if (at, roles) in closed:
            continue
        closed.add((at, roles))
        steps = [(5, "I", at, role, "") for role in ("user", "assistant")]
        if at < len(rows):
            _, own, text = rows[at]
            heapq.heappush(ways, (cost + 2, audit + "D", at + 1, roles, lines))
            if faults[at] in ("", "truncated"):
                extra = 5 if faults[at] else 0
                steps += [(extra, "K", at + 1, own, text), *[(extra + 1, "R", at + 1, role, text) for role in ("user", "assistant")]]
        for more, letter, to, role, text in steps:
            if re.fullmatch(r"s?(ua)*u?", roles + role[:1]):
                heapq.heappush(ways, (cost + more, audit + letter, to, roles + role[:1], (*lines, f"{role}:{text}")))
    turns = {turn for turn, *_ in rows if turn is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
        sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def transcripts():
    """Short ones of every kind, some with repeated or missing turn numbers, and one without a conv_id."""
    rng = random.Random(5)
    found = {}
    for conv in [None, *range(60)]:
        rows = []
        for turn in range(rng.randint(1, 12)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = rng.choice([None, "", " \n", "Yes.", "No!  ", "cut off", f"Number {turn}?", f"said {turn}.", f"Said {turn}."])
            rows += [(rng.choice([turn, turn, turn + 3, None]), role, text)] * rng.choice([1, 1, 1, 2])
        found[conv] = rows
    return found


@pytest.mark.parametrize("piece_bits", [12, 1])
def test_edits_are_the_cheapest(spark, monkeypatch, piece_bits):
    monkeypatch.setattr(conversations, "PIECE_BITS", piece_bits)
    made = transcripts()
    frame = spark.createDataFrame([(c, *row, "x", 1, 2, "y") for c, rows in made.items() for row in rows], SCHEMA).repartition(5)
    found = {r.conv_id: tuple(r)[1:] for r in conversations.repaired(frame).collect()}
    assert found.keys() == made.keys()
    for conv, rows in made.items():
        filled = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
        filled.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).digest()))
        assert found[conv] == cheapest(filled), filled


def test_a_long_transcript_spans_pieces_and_partitions(spark):
    """20,000 turns of one conversation, every seventh one repeated: the repeats go, the rest stays."""
    rows = spark.range(20_000).selectExpr(
        "1L AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, '.') AS text", "IF(id % 7 = 0, 2, 1) AS times"
    ).selectExpr("*", "explode(sequence(1, times))")
    (found,) = conversations.repaired(rows).collect()
    lines = "\n".join(f"{('user', 'assistant')[i % 2]}:Turn {i}." for i in range(20_000))
    assert found.audit == "".join("KD" if i % 7 == 0 else "K" for i in range(20_000))
    assert (found.duplicate, found.cost, found.gaps) == (2858, 5716, 0)
    assert found.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()


def test_no_turns(spark):
    assert conversations.repaired(spark.createDataFrame([], SCHEMA)).count() == 0
