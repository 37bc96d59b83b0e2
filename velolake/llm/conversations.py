"""Repair of chat transcripts: the cheapest edits that make the roles alternate, by block tables of cost vectors.

A repaired transcript is empty, or an optional system turn followed by pairs of a user and an assistant turn.
Read backward, a transcript turns the costs still to come from each of four places in that pattern into the
costs from one turn earlier.  Less their minimum, few such cost vectors exist, so the change that any block of
``BLOCK`` turns makes to any vector fits a table.  Transcripts are cut into pieces of bounded length: their tables' entries
are composed side by side, and only one number per piece is handed from the last piece of a transcript to its first.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velolake.llm.common import staged

DELETE, INSERT, RELABEL, TRUNCATED = 2, 5, 1, 5
#: Places in the pattern: nothing written yet, after the system turn, after a user turn, after an assistant turn.
PLACES = range(4)
#: Where a user or assistant turn leads from each place, and its role.
ONWARD, ROLES = (2, 2, 3, 2), ("user", "user", "assistant", "user")
#: What the edits of a finished transcript still cost: a user turn needs its answer, a system turn needs both.
FINISHED = (0, 2 * INSERT, INSERT, 0)
#: A turn's mark is its role (system, user, assistant, other) times 4 and its fault (none, truncated, blank, duplicate);
#: one more mark fills up a block that is too short.
FAULTS, NO_TURN, BLOCK = 4, 16, 4
PIECE_BITS = 12


def choices(mark: int, place: int) -> list[tuple[str, int, int]]:
    """Letter, cost and next place of every edit that uses up a turn, in the order of their letters."""
    role, fault = divmod(mark, FAULTS)
    found = [("D", DELETE, place)]
    if fault < 2:
        extra = TRUNCATED * fault
        if role == 0 and place == 0:
            found.append(("K", extra, 1))
        elif role in (1, 2) and ROLES[place] == ("user", "assistant")[role - 1]:
            found.append(("K", extra, ONWARD[place]))
        found.append(("R", RELABEL + extra, ONWARD[place]))
    return found


def earlier(mark: int, later: tuple[int, ...]) -> tuple[int, ...]:
    """Costs from each place before a turn, given those after it."""
    costs = [min(cost + later[to] for _, cost, to in choices(mark, place)) for place in PLACES]
    for _ in PLACES:
        costs = [min(costs[place], INSERT + costs[ONWARD[place]]) for place in PLACES]
    return tuple(costs)


class Tables:
    """All cost vectors that occur, and what each block of turns makes of each of them."""

    def __init__(self):
        self.vectors, number, steps = [FINISHED], {FINISHED: 0}, []
        for vector in self.vectors:  # grows while it is read
            row = []
            for mark in range(NO_TURN):
                costs = earlier(mark, vector)
                reduced = tuple(c - min(costs) for c in costs)
                if reduced not in number:
                    number[reduced] = len(self.vectors)
                    self.vectors.append(reduced)
                row.append(number[reduced])
            steps.append([*row, number[vector]])
        step = np.array(steps, np.int16).T
        #: By block (its marks as digits, the first one leading) and the vector after it: the vector before it.
        self.before = step
        for _ in range(BLOCK - 1):
            self.before = step[:, self.before].reshape(-1, len(self.vectors))
        self.traces: dict[tuple[int, int, int], tuple[str, int, int]] = {}

    def blocks(self, marks: bytes) -> np.ndarray:
        digits = np.frombuffer(marks.rjust(-(-len(marks) // BLOCK) * BLOCK, bytes((NO_TURN,))), np.uint8).reshape(-1, BLOCK)
        return digits @ (NO_TURN + 1) ** np.arange(BLOCK - 1, -1, -1)

    def change(self, marks: bytes) -> np.ndarray:
        """For each vector after these turns, the one before them."""
        reached = np.arange(len(self.vectors), dtype=np.int16)
        for block in self.blocks(marks)[::-1]:
            reached = self.before[block][reached]
        return reached

    def trace(self, block: int, after: int, place: int) -> tuple[str, int, int]:
        """Edits of one block from ``place`` on, their cost and the place reached.

        The turns are expanded backward from the vector after the block.  Read forward, the least letter that stays
        on a cheapest way is then the right one, as a letter alone decides what comes next.
        """
        key = (block, after, place)
        if key not in self.traces:
            marks = [block // (NO_TURN + 1) ** i % (NO_TURN + 1) for i in range(BLOCK - 1, -1, -1)]
            marks = [m for m in marks if m != NO_TURN]
            costs = [self.vectors[after]]
            for mark in reversed(marks):
                costs.insert(0, earlier(mark, costs[0]))
            letters, spent = "", 0
            for i, mark in enumerate(marks):
                while True:
                    ways = [*choices(mark, place), ("I", INSERT, None)]
                    letter, cost, to = min(w for w in ways if w[1] + (costs[i][ONWARD[place]] if w[2] is None else costs[i + 1][w[2]]) == costs[i][place])
                    letters, spent, place = letters + letter, spent + cost, ONWARD[place] if to is None else to
                    if letter != "I":
                        break
            self.traces[key] = (letters, spent, place)
        return self.traces[key]

    def edits(self, marks: bytes, after: int) -> list[tuple[str, int, int]]:
        """For each place before these turns: the edits, their cost and the place reached."""
        blocks = self.blocks(marks).tolist()
        vectors = [after]
        for block in reversed(blocks):
            vectors.append(int(self.before[block, vectors[-1]]))
        found = []
        for place in PLACES:
            letters, spent = [], 0
            for block, vector in zip(blocks, vectors[-2::-1]):
                some, cost, place = self.trace(block, vector, place)
                letters.append(some)
                spent += cost
            found.append(("".join(letters), spent, place))
        return found


@functools.lru_cache(maxsize=1)
def tables() -> Tables:
    return Tables()


def marked(turns: DataFrame) -> DataFrame:
    """Order and mark of every turn, without its text: conversation, turn, role, digest, at, mark.

    ``at`` rises along the transcripts over all partitions.  Turns are dealt out by ranges of their order, so a long
    transcript spreads over many tasks.
    """
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    order = ["conversation", "turn", "role", "digest"]
    ordered = turns.select(*order, last.alias("last")).repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = staged(ordered.withColumn("at", F.monotonically_increasing_id()), "turn-order")
    # Only the first of equal turns has its place in this table, so no key of the join is frequent.
    first = ordered.groupBy("conversation", "role", "digest").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    fault = F.when(F.col("last") == "", 2).when(F.col("first").isNull(), 3).when(F.col("last").isin(".", "!", "?"), 0).otherwise(1)
    return ordered.join(first, "at", "left").select(*order, "at", (role * FAULTS + fault).alias("mark"))


def pieces_of(turns: DataFrame) -> DataFrame:
    """Runs of at most 4,096 turns of one transcript: conversation, piece, first (order of its first turn) and marks."""
    piece = F.shiftright("at", PIECE_BITS).alias("piece")
    turn = F.struct("at", "turn", "role", "digest", "mark")
    grouped = turns.groupBy("conversation", piece).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return grouped.select("conversation", "piece", F.get("turns", F.lit(0)).alias("first"), F.col("turns.mark").alias("marks"))


def with_edits(pieces: DataFrame) -> DataFrame:
    """Add ``edits`` to the pieces: by place before the piece, the letters, cost and place after it."""

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            changes = [tables().change(bytes(m)).tolist() for m in batch["marks"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["conversation"], batch["piece"], pa.array(changes, pa.list_(pa.int16()))], ["conversation", "piece", "change"])

    def hand_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, vector = (), 0
        for batch in batches:
            after = []
            for own, changes in zip(batch["conversation"].to_pylist(), batch["change"].to_pylist()):
                if own != conversation:
                    conversation, vector = own, 0
                after.append(vector)
                vector = changes[vector]
            yield pa.RecordBatch.from_arrays([batch["piece"], batch["conversation"], pa.array(after, pa.int32())], ["piece", "conversation", "after"])

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("letters", pa.string()), ("cost", pa.int64()), ("place", pa.int32())]))
        for batch in batches:
            found = [
                [dict(zip(("letters", "cost", "place"), way)) for way in tables().edits(bytes(marks), after)]
                for marks, after in zip(batch["marks"].to_pylist(), batch["after"].to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, kind)], [*batch.schema.names[:-1], "edits"])

    key = pieces.schema["conversation"].dataType.simpleString()
    changes = pieces.select("conversation", "piece", "marks").mapInArrow(change, f"conversation {key}, piece long, change array<short>")
    backward = changes.repartition("conversation").sortWithinPartitions("conversation", F.desc("piece"))
    after = backward.mapInArrow(hand_on, f"piece long, conversation {key}, after int")
    known = pieces.join(after.withColumnRenamed("conversation", "of"), ["piece"]).where(F.col("conversation").eqNullSafe(F.col("of"))).drop("of")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in known.schema[:-1])
    return known.mapInArrow(edit, f"{fields}, edits array<struct<letters: string, cost: bigint, place: int>>")


class Transcript:
    """Running result of one transcript, whose turns arrive in order and are not kept."""

    def __init__(self, conversation):
        self.conversation, self.place, self.out_place, self.cost = conversation, 0, 0, 0
        self.letters, self.audit, self.read = [], [], 0
        self.faults, self.illegal, self.role = [0] * FAULTS, 0, None
        self.first_turn = self.last_turn = None
        self.turns, self.sha, self.lines = 0, hashlib.sha256(), 0

    def write(self, role: str, text: str) -> None:
        self.sha.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
        self.lines += 1

    def plan(self, edits: list[dict], marks: list[int]) -> None:
        way = edits[self.place]
        self.letters.append(way["letters"])
        self.cost += way["cost"]
        self.place = way["place"]
        for fault in range(FAULTS):
            self.faults[fault] += sum(m % FAULTS == fault for m in marks)

    def insert(self) -> None:
        self.write(ROLES[self.out_place], "")
        self.out_place = ONWARD[self.out_place]

    def take(self, turn: int | None, role: str, text: str) -> None:
        if self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = role
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        while True:
            if self.read == len(self.letters[0]):
                self.audit.append(self.letters.pop(0))
                self.read = 0
                continue
            letter = self.letters[0][self.read]
            self.read += 1
            if letter != "I":
                break
            self.insert()
        if letter == "K":
            self.write(role, text)
            self.out_place = 1 if role[:1] == "s" else ONWARD[self.out_place]
        elif letter == "R":
            self.write(ROLES[self.out_place], text)
            self.out_place = ONWARD[self.out_place]

    def result(self) -> tuple:
        missing = FINISHED[self.out_place] // INSERT
        for _ in range(missing):
            self.insert()
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        _, truncated, blank, duplicate = self.faults
        audit = "".join(self.audit + self.letters) + "I" * missing
        return (self.conversation, gaps, blank, duplicate, truncated, self.illegal, self.cost + missing * INSERT, audit, self.sha.hexdigest())


def repaired(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row per transcript: its faults and the cheapest edits that mend it.

    ``turns`` has the ``conversation``, turn, role and text; other columns are ignored.  Turns are taken in the order
    of ``turn``, nulls first, then of role and a digest of the text.  Null roles and texts count as one space, and turns without a
    conversation form one transcript.  The first fault of a turn counts: ``blank`` (no visible character), ``duplicate`` (role and text
    seen before) or ``truncated`` (no final . ! or ?).  ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose
    roles may not follow each other.  ``audit`` has a letter per edit: K keeps a turn (cost 0), R makes it a
    user or assistant turn (1), D deletes it (2), I inserts an empty turn (5); blank and duplicate turns must go, and a truncated turn
    that stays costs 5 more.  Of equally cheap audits the least in ASCII is taken.  ``repaired_sha256`` digests the lines ``role:text`` of the result.

    The digest needs the texts of one transcript in order, so each is streamed through one task, which keeps no more than its audit.
    """
    filled = turns.select(
        F.col(conversation).alias("conversation"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    ).withColumn("digest", F.unhex(F.md5("text")))
    pieces = with_edits(staged(pieces_of(marked(filled)), "turn-pieces"))
    plans = pieces.select("conversation", "first.turn", "first.role", "first.digest", F.col("piece"), F.lit(None).cast("string").alias("text"), "marks", "edits")
    none = [F.lit(None).cast(pieces.schema[c].dataType).alias(c) for c in ("marks", "edits")]
    texts = filled.select("conversation", "turn", "role", "digest", F.lit(None).cast("long").alias("piece"), "text", *none)
    # A plan stands before the first turn that it is about.  Turns equal to that one are interchangeable.
    rows = plans.union(texts).repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "digest", F.col("piece").asc_nulls_last())
    key = filled.schema["conversation"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []
        names = ["conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

        def results() -> pa.RecordBatch:
            kinds = [batch_key, *[pa.int64()] * 6, pa.string(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)

        for batch in batches:
            batch_key = batch.schema.field("conversation").type
            for own, turn, role, _, _, text, marks, edits in zip(*[c.to_pylist() for c in batch.columns]):
                if now is None or own != now.conversation:
                    if now:
                        done.append(now.result())
                    now = Transcript(own)
                if edits is None:
                    now.take(turn, role, text)
                else:
                    now.plan(edits, marks)
            if done:
                yield results()
                done = []
        if now:
            done.append(now.result())
            yield results()

    counts = ", ".join(f"{c} long" for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    found = rows.mapInArrow(read, f"conversation {key}, {counts}, audit string, repaired_sha256 string")
    return found.withColumnRenamed("conversation", conversation)
